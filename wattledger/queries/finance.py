"""Queries about tariffs, invoices and revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.queries.inputs import AS_OF, read
from wattledger.reports import billing, tariffs


def tariff_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contract version and tariff in effect on each reading's date.

    The fact tables use the current tariff, but disputes need the point-in-time one. Among the plant's
    versions whose business dates cover the reading date, the latest loaded by that date applies, falling
    back to the earliest loaded. Readings with no matching version are kept with nulls.
    """
    return tariffs.tariff_as_of(*read(spark, folder, "plant_readings", "contracts"))


def invoice_tariff_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each invoice charged the tariff in effect for its billing period.

    The expected charge is the invoiced energy times the tariff of the invoice's contract on the first day
    of the period. A difference of more than one cent is a mismatch.
    """
    return tariffs.invoice_tariff_audit(*read(spark, folder, "invoices", "contracts"))


def invoice_explanation(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the invoiced amount by plant and month.

    The amount is split into capacity charge, energy at the correct tariff, tariff error and an unexplained
    residual, which is 0 for a correct invoice. Metered energy and offline readings are included for
    context. Invoices that cannot be audited are excluded.
    """
    return tariffs.invoice_explanation(
        *read(spark, folder, "invoices", "contracts", "plant_readings")
    )


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare revenue at the current tariff with revenue at the point-in-time tariff.

    Returns one row per plant and month. The count and energy of readings not covered by any contract
    are reported separately.
    """
    return tariffs.revenue_restatement(
        *read(spark, folder, "fact_generation", "contracts")
    )


def billed_vs_collected(spark: SparkSession, folder: str) -> DataFrame:
    """Return billed and collected revenue by client and month, with year-to-date totals.

    A paid invoice counts as collected in its own billing period, regardless of the payment date.
    Invoices with a malformed period are excluded, and the running totals reset each January.
    """
    return billing.billed_vs_collected(*read(spark, folder, "invoices"))


def receivables_ageing(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each client's outstanding invoices by ageing bucket, and its typical days to payment.

    Amounts are grouped into 30-day buckets by invoice date, so that collections can prioritise the oldest.
    Credit notes are included as signed amounts.
    """
    return billing.receivables_ageing(*read(spark, folder, "invoices"), as_of)


def billing_period_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months in which a contract was billed more than once or not at all.

    A 30-day billing cycle drifts across month boundaries and causes both. Only the months from a
    contract's first to its last invoice are checked.
    """
    return billing.billing_period_gaps(*read(spark, folder, "invoices"))


def revenue_per_mwh(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoiced revenue and margin per metered MWh, by plant and month.

    The margin is the invoiced total minus the cost of the gas delivered in that month. If a month has
    no invoice, fuel cost or energy, the measures that depend on it are null.
    """
    return billing.revenue_per_mwh(
        *read(spark, folder, "plant_readings", "invoices", "fuel_deliveries")
    )


def energy_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile invoiced and metered energy by plant and month.

    Months present in only one source are kept and flagged in `coverage`, since unbilled energy and
    invoices without telemetry are the most important findings.
    """
    return billing.energy_reconciliation(
        *read(spark, folder, "plant_readings", "invoices")
    )
