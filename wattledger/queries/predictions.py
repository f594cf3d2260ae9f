"""Queries that train a model and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.models import forecast, load_shapes, outage_risk
from wattledger.queries.inputs import read


def output_forecast(
    spark: SparkSession, folder: str, month: date = date(2024, 6, 1)
) -> DataFrame:
    """Forecast each active plant's running output for every slot of a month.

    The forecast supports planning of gas supply and contracted delivery. Only readings before the month
    are used, and a plant needs a week's worth of running readings in the previous month.
    """
    return forecast.output_forecast(*read(spark, folder, "plant_readings"), month)


def outage_risk_model(
    spark: SparkSession, folder: str, first_day: date = date(2024, 5, 1)
) -> DataFrame:
    """Return each running plant's daily outage probability and actual outcome from `first_day` onwards.

    The model is trained on the days before `first_day`. To avoid data leakage, each prediction uses only
    readings and alarms from before the day being scored.
    """
    return outage_risk.predict_outage_risk(
        *read(spark, folder, "plant_readings", "equipment_alarms"), first_day
    )


def load_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group plants into four clusters by daily load shape.

    A load shape is the mean load in each three-hour slot, centred on the plant's overall level, so
    plants that serve similar demand can be benchmarked together regardless of size.
    """
    return load_shapes.load_shape_clusters(*read(spark, folder, "plant_readings"))
