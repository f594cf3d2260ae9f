"""Tests for model coverage, accuracy on held-out data, and absence of leakage from future data."""

from datetime import timedelta

import numpy
import pytest
from pyspark.sql.functions import col, when

from tests.archives import at, day, make_df, to_sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from wattledger.models.forecast import output_forecast
from wattledger.models.load_shapes import load_shape_clusters
from wattledger.models.outage_risk import predict_outage_risk
from wattledger.plans.cleansing import clean_alarms, clean_readings
from wattledger.queries import predictions
from wattledger.queries.inputs import read
from wattledger.sources.feeds import ALARMS, READINGS

JUNE = day("2024-06-01")


def make_slot_readings(plant_id, start, values, column="mw_output"):
    """Return one raw reading per value, at three-hour intervals."""
    timestamps = (
        at(start) + timedelta(hours=3 * index) for index in range(len(values))
    )
    return [
        {"plant_id": plant_id, "reading_timestamp": timestamp, column: value}
        for timestamp, value in zip(timestamps, values)
    ]


def make_clean_readings_df(spark, rows):
    return clean_readings(
        make_df(
            spark, READINGS.ddl, [*rows, {"plant_id": "untimed", "mw_output": 1.0}, {}]
        )
    )


def test_forecast_beats_per_plant_mean_baseline_on_held_out_month(
    spark, medium_archive
):
    online_pdf = run_sql(
        """SELECT plant_id, time_bucket(INTERVAL 3 HOUR, reading_timestamp) AS slot_start, mw_output
        FROM scada_plant_hourly WHERE mw_output > 0 AND upper(status) IS DISTINCT FROM 'OFFLINE'""",
        medium_archive,
    ).to_pandas()
    train_pdf = online_pdf[online_pdf.slot_start < "2024-06-01"]
    may_counts = train_pdf[train_pdf.slot_start >= "2024-05-01"].plant_id.value_counts()
    forecast_pdf = (
        predictions.output_forecast(spark, medium_archive).toArrow().to_pandas()
    )
    assert forecast_pdf.plant_id.value_counts().to_dict() == dict.fromkeys(
        may_counts[may_counts >= 56].index, 240
    )

    june_pdf = forecast_pdf.merge(online_pdf)
    baseline_mae = (
        (
            june_pdf.mw_output
            - june_pdf.plant_id.map(train_pdf.groupby("plant_id").mw_output.mean())
        )
        .abs()
        .mean()
    )
    assert (
        june_pdf.mw_output - june_pdf.forecast_mw
    ).abs().mean() <= 0.7 * baseline_mae


def test_forecast_fills_unseen_slots_and_ignores_target_month_readings(spark):
    rows = make_slot_readings(
        "midnight only", "2024-05-31", [5.0]
    ) * 56 + make_slot_readings("midnight only", "2024-06-01", [900.0] * 8)
    rows += make_slot_readings(
        "one too few", "2024-05-01", [5.0] * 55 + [0.0, -1.0, None]
    ) + make_slot_readings(None, "2024-05-01", [5.0] * 60)
    forecast = to_sorted_tuples(
        output_forecast(make_clean_readings_df(spark, rows), JUNE),
        "plant_id",
        "forecast_mw",
    )
    assert forecast == [("midnight only", pytest.approx(5.0))] * 240


@pytest.fixture(scope="module")
def risks(spark, medium_archive):
    return predictions.outage_risk_model(spark, medium_archive)


def test_outage_risk_scores_all_eligible_plant_days_and_meets_held_out_auc(
    risks, medium_archive
):
    expected_sql = """
        WITH days AS (
            SELECT plant_id, reading_timestamp::DATE AS day, max(if(upper(status) = 'OFFLINE', 1, 0)) AS offline
            FROM scada_plant_hourly GROUP BY ALL
        )
        SELECT plant_id, today.day AS risk_date, today.offline AS went_offline
        FROM days today JOIN days eve USING (plant_id)
        WHERE eve.day + 1 = today.day AND eve.offline = 0 AND today.day >= '2024-05-01'"""
    assert_same_rows(risks.drop("risk_score"), run_sql(expected_sql, medium_archive))

    scored_pdf = risks.toArrow().to_pandas()
    outage_count = scored_pdf.went_offline.sum()
    mann_whitney_u = (
        scored_pdf.risk_score.rank()[scored_pdf.went_offline == 1].sum()
        - outage_count * (outage_count + 1) / 2
    )
    assert (
        scored_pdf.risk_score.between(0, 1).all()
        and mann_whitney_u / (outage_count * (len(scored_pdf) - outage_count)) >= 0.68
    )


def test_outage_risk_does_not_leak_same_day_data(spark, risks, medium_archive):
    risk_date = day("2024-05-20")
    readings_df, alarms_df = read(
        spark, medium_archive, "plant_readings", "equipment_alarms"
    )
    is_past = col("reading_date") < risk_date
    masked_cols = {
        name: when(is_past, col(name)).otherwise(0)
        for name in ("is_available", "load_factor_pct")
    }
    masked_risks_df = predict_outage_risk(
        readings_df.withColumns(masked_cols),
        alarms_df.filter(col("alarm_date") < risk_date),
        day("2024-05-01"),
    )
    scores = [
        dict(
            to_sorted_tuples(
                df.filter(df.risk_date == risk_date), "plant_id", "risk_score"
            )
        )
        for df in (risks, masked_risks_df)
    ]
    assert scores[0] and scores[1] == pytest.approx(scores[0])


def test_outage_risk_falls_back_to_base_rate_without_training_outages(spark):
    readings_df = make_clean_readings_df(
        spark,
        make_slot_readings("P1", "2024-05-29", [None] * 24 + ["offline"], "status"),
    )
    risk_df = predict_outage_risk(
        readings_df, clean_alarms(make_df(spark, ALARMS.ddl, [{}])), JUNE
    )
    assert to_sorted_tuples(risk_df) == [("P1", JUNE, 1, 0.25)]


def test_clusters_explain_most_load_shape_variance(spark, medium_archive):
    loads_pdf = run_sql(
        """SELECT plant_id, hour(reading_timestamp) // 3 AS slot, load_factor_pct FROM scada_plant_hourly
        WHERE load_factor_pct > 0 AND reading_timestamp IS NOT NULL""",
        medium_archive,
    ).to_pandas()
    slot_means = loads_pdf.pivot_table("load_factor_pct", "plant_id", "slot").dropna()
    shapes = slot_means.sub(slot_means.mean(axis=1), axis=0)
    result_pdf = (
        predictions.load_shape_clusters(spark, medium_archive).toArrow().to_pandas()
    )
    result_pdf = result_pdf.set_index("plant_id").sort_index()

    assert list(result_pdf.index) == list(shapes.index) and set(
        result_pdf.cluster_id
    ) == {0, 1, 2, 3}
    assert list(result_pdf.readings) == list(
        loads_pdf.plant_id.value_counts()[shapes.index]
    )
    centroids = shapes.groupby(result_pdf.cluster_id).transform("mean")
    assert numpy.allclose(result_pdf.swing_pct, shapes.max(axis=1) - shapes.min(axis=1))
    assert numpy.allclose(
        result_pdf.distance, numpy.linalg.norm(shapes - centroids, axis=1)
    )
    assert (result_pdf.distance**2).sum() <= 0.3 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("plants", [1, 3])
def test_clustering_handles_fewer_shapes_than_clusters(spark, plants):
    rows = make_slot_readings(
        "seven slots", "2024-01-01", [50.0] * 7 + [0.0], "load_factor_pct"
    )
    for index in range(plants):
        rows += make_slot_readings(
            f"P{index}", "2024-01-01", [50.0 + index] * 8, "load_factor_pct"
        )
    assert to_sorted_tuples(
        load_shape_clusters(make_clean_readings_df(spark, rows))
    ) == [(f"P{n}", 8, 0.0, 0, 0.0) for n in range(plants)]
