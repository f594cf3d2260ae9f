"""Fuel reports: gas delivered versus consumed, and supplier pricing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from wattledger.functions import exact
from wattledger.functions.cleaning import (
    null_if_negative,
    null_if_not_positive,
    trim_and_uppercase,
)
from wattledger.functions.columns import all_not_null, alias_columns
from wattledger.functions.dates import month_start, year_month
from wattledger.operators.quarantine import union_by_name
from wattledger.plans.star import aggregate_by_plant_month


def fuel_balance(readings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute each plant's monthly gas surplus and its running total. Drift suggests a leak or a faulty meter."""
    consumption = readings.selectExpr(
        "plant_id", "reading_date AS day", "fuel_consumed_mscf"
    )
    delivery_volumes = deliveries.selectExpr(
        "plant_id", "delivery_date AS day", "volume_mscf"
    )
    delivered = exact.sum_or_zero("volume_mscf")
    consumed = exact.sum_or_zero("fuel_consumed_mscf")
    monthly_balances = aggregate_by_plant_month(
        union_by_name([consumption, delivery_volumes]).filter(
            all_not_null("plant_id", "day")
        ),
        "day",
        "period",
        delivered_mscf=delivered,
        consumed_mscf=consumed,
        balance_mscf=exact.round_to_scale(delivered - consumed),
    )
    cumulative_window = Window.partitionBy("plant_id").orderBy("period")
    return monthly_balances.withColumn(
        "running_balance_mscf", exact.total("balance_mscf", over=cumulative_window)
    )


def fuel_supplier_prices(
    raw_deliveries: DataFrame, tolerance_usd: float = 0.01
) -> DataFrame:
    """Compute the volume-weighted price and count deliveries not billed at unit cost, per supplier and month.

    Supplier names are trimmed and uppercased before grouping. Mispricing is checked on raw values, so that
    charges for zero volume are caught. Volume, cost and price include only deliveries with a positive volume
    and a non-negative cost.
    """
    overcharge = exact.round_to_scale(
        col("total_cost_usd")
        - exact.exact_product("volume_mscf", "unit_cost_usd_mscf", 2)
    )
    is_mispriced = F.abs(overcharge) > tolerance_usd
    is_priced = (
        null_if_not_positive("volume_mscf").isNotNull()
        & null_if_negative("total_cost_usd").isNotNull()
    )
    volume, cost = (
        exact.total(when(is_priced, col(name)))
        for name in ("volume_mscf", "total_cost_usd")
    )
    metrics = {
        "deliveries": count("*"),
        "priced_deliveries": count_if(is_priced),
        "volume_mscf": volume,
        "cost_usd": cost,
        "price_usd_mscf": try_divide(cost, volume),
        "mispriced_deliveries": count_if(is_mispriced),
        "overcharge_usd": exact.sum_or_zero(
            when(overcharge > tolerance_usd, overcharge)
        ),
        "undercharge_usd": exact.sum_or_zero(
            when(overcharge < -tolerance_usd, -overcharge)
        ),
    }
    grain = {
        "supplier": trim_and_uppercase("supplier"),
        "period": month_start("delivery_date"),
    }
    return (
        raw_deliveries.groupBy(alias_columns(grain))
        .agg(*alias_columns(metrics))
        .withColumn("period", year_month("period"))
    )
