"""Predict the probability that a running plant goes offline the next day.

Outages tend to be preceded by a day or two of specific warnings. A logistic regression learns
which ones from a plant's alarms and telemetry on the two days before each case.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    exp,
    explode,
    greatest,
    hour,
    isnotnull,
    lit,
    log,
    log1p,
    map_from_arrays,
    pmod,
    unix_date,
    when,
)

from wattledger.functions.columns import all_not_null, alias_columns
from wattledger.functions.dates import SLOTS_PER_DAY
from wattledger.functions.exact import zero_if_null
from wattledger.functions.measures import CRITICAL, WARNING
from wattledger.reports.generation import filter_with_plant_and_time
from wattledger.sources.scratch import Saved

# Alarm codes are hashed into this many buckets, which bounds the size of each plant-day's code set.
_CODE_BUCKETS = 4096
_NUMERIC_FEATURES = [
    "warnings",
    "criticals",
    "earlier_warnings",
    "earlier_offline",
    "last_warning",
    "load",
    "units",
]


def predict_outage_risk(
    readings: DataFrame, alarms: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on the cases before `cutoff_date` and score those on or after it.

    A case is a plant and a `risk_date` with readings, where the plant ran throughout the previous day.
    If the training set does not contain both classes, every case gets the smoothed base rate.
    """
    is_training = col("risk_date") < cutoff_date
    cases = Saved(
        build_outage_cases(readings, alarms),
        training=count_if(is_training),
        outages=count_if(is_training & (col("went_offline") == 1)),
    )
    training_count = cases.figures["training"]
    outage_count = cases.figures["outages"]
    base_rate = lit((outage_count + 1) / (training_count + 2))
    score = (
        fit_risk_score(cases.rows.filter(is_training))
        if 0 < outage_count < training_count
        else base_rate
    )
    return cases.rows.filter(~is_training).select(
        "plant_id", "risk_date", "went_offline", score.alias("risk_score")
    )


def fit_risk_score(training_df: DataFrame) -> Column:
    """Fit the logistic regression and return it as a scoring expression. The input must contain both classes."""
    codes = sorted(
        row[0] for row in training_df.select(explode("codes")).distinct().collect()
    ) or ["none"]
    vectorizer = CountVectorizerModel.from_vocabulary(
        codes, inputCol="codes", outputCol="code_flags"
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "code_flags"], outputCol="features"
    )
    estimator = LogisticRegression(
        labelCol="went_offline", regParam=0.01, maxIter=50, tol=1e-4
    )
    model = estimator.fit(assembler.transform(vectorizer.transform(training_df)))

    weights = model.coefficients.toArray().tolist()
    margin = (
        sum(col(name) * weight for name, weight in zip(_NUMERIC_FEATURES, weights))
        + model.intercept
    )
    code_weights = map_from_arrays(lit(codes), lit(weights[len(_NUMERIC_FEATURES) :]))
    margin = aggregate(
        "codes", margin, lambda acc, code: acc + zero_if_null(code_weights[code])
    )
    return 1 / (1 + exp(-margin))


def build_outage_cases(readings: DataFrame, alarms: DataFrame) -> DataFrame:
    """Build one labelled row per case, with features taken only from the days before its `risk_date`."""
    day_window = Window.partitionBy("plant_id").orderBy(unix_date("day"))

    def value_at_offset(offset_days: int, name: str) -> Column:
        return F.max(name).over(day_window.rangeBetween(offset_days, offset_days))

    plant_days = _aggregate_plant_days(readings, alarms).withColumns(
        {
            "went_offline": value_at_offset(1, "offline"),
            "earlier_warnings": value_at_offset(-1, "warnings"),
            "earlier_offline": value_at_offset(-1, "offline"),
        }
    )
    # Normalize by unit count: a multi-unit park raises more alarms than a single unit in the same condition.
    units = greatest(col("readings") / SLOTS_PER_DAY, lit(1.0))
    features = {
        name: log1p(zero_if_null(name) / units)
        for name in ("warnings", "criticals", "earlier_warnings")
    }
    features |= {
        name: zero_if_null(name) for name in ("earlier_offline", "last_warning", "load")
    }
    features |= {"units": log(units), "codes": coalesce("codes", array())}
    return plant_days.filter((col("offline") == 0) & isnotnull("went_offline")).select(
        "plant_id",
        date_add("day", 1).alias("risk_date"),
        "went_offline",
        *alias_columns(features)
    )


def _aggregate_plant_days(readings: DataFrame, alarms: DataFrame) -> DataFrame:
    """Aggregate telemetry and alarms per plant and calendar day."""
    daily_telemetry = (
        filter_with_plant_and_time(readings)
        .groupBy("plant_id", col("reading_date").alias("day"))
        .agg(
            count("*").alias("readings"),
            (1 - F.min("is_available")).alias("offline"),
            avg("load_factor_pct").alias("load"),
        )
    )
    is_warning = col("severity") == WARNING
    valid_alarms = alarms.filter(all_not_null("plant_id", "alarm_timestamp"))
    daily_alarms = valid_alarms.groupBy("plant_id", col("alarm_date").alias("day")).agg(
        count_if(is_warning).alias("warnings"),
        count_if(col("severity") == CRITICAL).alias("criticals"),
        F.max(when(is_warning, hour("alarm_timestamp") + 1)).alias("last_warning"),
        collect_set(
            pmod(F.hash("alarm_code"), lit(_CODE_BUCKETS)).cast("string")
        ).alias("codes"),
    )
    return daily_telemetry.join(daily_alarms, ["plant_id", "day"], "full")
