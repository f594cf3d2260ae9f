"""Billing reports: invoiced and collected amounts, and reconciliation with metered energy."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    substring,
    try_divide,
    when,
)

from wattledger.functions import exact
from wattledger.functions.columns import alias_columns
from wattledger.functions.dates import is_year_month, parse_year_month, year_month
from wattledger.functions.measures import OUTSTANDING, PAID
from wattledger.plans.star import (
    monthly_billing,
    monthly_fuel,
    aggregate_by_plant_month,
)
from wattledger.reports.generation import filter_with_plant_and_time


def billed_vs_collected(invoices: DataFrame) -> DataFrame:
    """Return billed, collected and unpaid amounts per client and billing period, with year-to-date totals."""
    is_paid = col("payment_status") == PAID
    amount_aggs = {
        "billed_usd": _sum_billed_where(lit(True)),
        "collected_usd": _sum_billed_where(is_paid),
        "gap_usd": _sum_billed_where(~is_paid),
    }
    period_totals = (
        invoices.filter(is_year_month("billing_period"))
        .groupBy("client_id", "billing_period")
        .agg(*alias_columns(amount_aggs))
    )
    ytd_window = Window.partitionBy(
        "client_id", substring("billing_period", 1, 4)
    ).orderBy("billing_period")
    return period_totals.withColumns(
        {f"ytd_{name}": exact.total(name, over=ytd_window) for name in amount_aggs}
    )


def receivables_ageing(invoices: DataFrame, as_of: date) -> DataFrame:
    """Return each client's outstanding amounts by ageing bucket, with invoice counts and average days to payment."""
    is_outstanding = col("payment_status") == OUTSTANDING
    age_days = datediff(lit(as_of), "invoice_date")
    buckets = {
        "not_due_usd": age_days <= 30,
        "days_31_60_usd": age_days.between(31, 60),
        "days_61_90_usd": age_days.between(61, 90),
        "over_90_usd": age_days > 90,
        "undated_usd": age_days.isNull(),
    }
    ageing_aggs = {
        "open_invoices": count_if(is_outstanding),
        "overdue_invoices": count_if(is_outstanding & ~buckets["not_due_usd"]),
        **{
            name: _sum_billed_where(is_outstanding & in_bucket)
            for name, in_bucket in buckets.items()
        },
        "avg_days_to_payment": avg(
            when(col("payment_status") == PAID, col("days_to_payment"))
        ),
    }
    return invoices.groupBy("client_id").agg(*alias_columns(ageing_aggs))


def billing_period_gaps(invoices: DataFrame) -> DataFrame:
    """Find months with no invoice or multiple invoices between each contract's first and last billing period."""
    valid_invoices = invoices.filter(
        isnotnull("contract_id") & is_year_month("billing_period")
    )
    billed_months = valid_invoices.groupBy(
        "contract_id", parse_year_month("billing_period").alias("month")
    ).agg(
        count("*").alias("rows"),
        count_distinct("invoice_id").alias("ids"),
        exact.total("total_invoice_usd").alias("billed"),
    )
    # Expand each billed month to include the unbilled months before the next billed one.
    next_billed_month = lead("month").over(
        Window.partitionBy("contract_id").orderBy("month")
    )
    month_ranges = billed_months.withColumn(
        "until", coalesce(add_months(next_billed_month, -1), "month")
    )
    month_spine = month_ranges.withColumn(
        "period", explode(sequence("month", "until", expr("INTERVAL 1 MONTH")))
    )
    is_billed = col("period") == col("month")
    return month_spine.filter(~is_billed | (col("rows") > 1)).select(
        "contract_id",
        year_month("period").alias("billing_period"),
        when(is_billed, "repeated").otherwise("missing").alias("finding"),
        when(is_billed, col("rows")).otherwise(0).alias("invoice_rows"),
        when(is_billed, col("ids")).otherwise(0).alias("distinct_invoices"),
        when(is_billed, col("billed")).alias("billed_usd"),
    )


def revenue_per_mwh(
    readings: DataFrame, invoices: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return invoiced revenue and margin over fuel cost per metered MWh, by plant and month."""
    join_keys = ["plant_id", "reading_ym"]
    energy = aggregate_by_plant_month(
        filter_with_plant_and_time(readings),
        "reading_date",
        "reading_ym",
        total_energy_mwh=exact.total("energy_mwh"),
    )
    billing = monthly_billing(invoices).withColumnRenamed(
        "billing_period", "reading_ym"
    )
    fuel = monthly_fuel(deliveries).withColumnRenamed("delivery_ym", "reading_ym")
    margin = exact.round_to_scale(col("total_invoice_usd") - col("total_fuel_cost_usd"))
    monthly_totals = energy.join(billing, join_keys, "left").join(
        fuel, join_keys, "left"
    )
    return monthly_totals.select(
        *energy.columns,
        "total_invoice_usd",
        "total_fuel_cost_usd",
        try_divide("total_invoice_usd", "total_energy_mwh").alias("revenue_per_mwh"),
        try_divide(margin, "total_energy_mwh").alias("margin_per_mwh"),
    )


def energy_reconciliation(readings: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile invoiced and metered energy per plant and month, including months present on only one side."""
    metered = aggregate_by_plant_month(
        filter_with_plant_and_time(readings),
        "reading_timestamp",
        "period",
        readings=count("*"),
        metered_mwh=exact.total("energy_mwh"),
    )
    invoiced = (
        invoices.filter(isnotnull("plant_id") & is_year_month("billing_period"))
        .groupBy("plant_id", col("billing_period").alias("period"))
        .agg(
            count("*").alias("invoices"),
            exact.total("energy_delivered_mwh").alias("invoiced_mwh"),
        )
    )
    coverage = when(isnull("invoices"), "metered_only").when(
        isnull("readings"), "invoiced_only"
    )
    return metered.join(invoiced, ["plant_id", "period"], "full").select(
        "plant_id",
        "period",
        exact.zero_if_null("readings").alias("readings"),
        exact.zero_if_null("invoices").alias("invoices"),
        "metered_mwh",
        "invoiced_mwh",
        exact.round_to_scale(
            exact.zero_if_null("invoiced_mwh") - exact.zero_if_null("metered_mwh")
        ).alias("gap_mwh"),
        coverage.otherwise("both").alias("coverage"),
    )


def _sum_billed_where(condition: Column) -> Column:
    """Return an aggregate expression that sums the invoice totals matching `condition`, or 0 if none match."""
    return exact.sum_or_zero(when(condition, col("total_invoice_usd")))
