"""Power purchase agreement reports: renegotiations, contracted capacity, expiry and client exposure."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_first,
    lag,
    posexplode,
    sort_array,
    struct,
    trunc,
    when,
)

from wattledger.functions import exact
from wattledger.functions.columns import alias_columns
from wattledger.operators.components import connected_components
from wattledger.operators.history import (
    EFFECTIVE_END,
    EFFECTIVE_START,
    IS_CURRENT,
    get_current_versions,
)
from wattledger.operators.joins import skew_safe_join
from wattledger.sources.scratch import Saved


def contract_renegotiations(history: DataFrame) -> DataFrame:
    """Return tariff and capacity changes between versions effective for at least a day, with their revenue impact."""
    terms = struct(
        col("tariff_usd_per_mwh").alias("tariff"),
        col("contracted_capacity_mw").alias("capacity"),
    )
    revenue = col("annual_contracted_revenue_usd")
    version_window = Window.partitionBy("contract_id").orderBy(EFFECTIVE_START)
    with_previous = history.filter(
        col(EFFECTIVE_END) > col(EFFECTIVE_START)
    ).withColumns(
        {
            "old": lag(terms).over(version_window),
            "new": terms,
            "revenue_change": revenue - lag(revenue).over(version_window),
        }
    )
    change_columns = {
        "changed_on": col(EFFECTIVE_START),
        "old_tariff": col("old.tariff"),
        "new_tariff": col("new.tariff"),
        "old_capacity_mw": col("old.capacity"),
        "new_capacity_mw": col("new.capacity"),
        "tariff_change_pct": exact.percent(
            exact.round_to_scale(col("new.tariff") - col("old.tariff")),
            col("old.tariff"),
        ),
        "annual_revenue_change_usd": F.round("revenue_change", 2),
    }
    return with_previous.filter(col("old") != col("new")).select(
        "contract_id", *alias_columns(change_columns)
    )


def contract_audit_listing(dim_contracts: DataFrame, page_size: int = 20) -> DataFrame:
    """Return the first page of contract versions sorted by contract id, with closed versions before the current one."""
    sort_columns = ["contract_id", IS_CURRENT, "contract_key"]
    detail_columns = ["client_name", "tariff_usd_per_mwh", "contract_status"]
    page = dim_contracts.orderBy(sort_columns).limit(page_size)
    indexed_df = page.select(
        posexplode(sort_array(collect_list(struct(*sort_columns, *detail_columns))))
    )
    numbered_df = indexed_df.select((col("pos") + 1).alias("row_no"), "col.*")
    return numbered_df.select(
        "row_no", "contract_key", "contract_id", *detail_columns, IS_CURRENT
    )


def contract_over_capacity(
    contract_history: DataFrame, plant_history: DataFrame
) -> DataFrame:
    """Return the current contracts that individually exceed their plant's installed capacity."""
    contract_columns = [
        "contract_id",
        "plant_id",
        "client_id",
        "contracted_capacity_mw",
    ]
    contracts = get_current_versions(contract_history).select(contract_columns)
    plants = get_current_versions(plant_history).select(
        "plant_id", "installed_capacity_mw"
    )
    excess_mw = col("contracted_capacity_mw") - col("installed_capacity_mw")
    over_capacity_df = skew_safe_join(contracts, plants, ["plant_id"], "inner").filter(
        excess_mw > 0
    )
    return over_capacity_df.select(
        *contract_columns,
        "installed_capacity_mw",
        exact.round_to_scale(excess_mw).alias("excess_mw")
    )


def contract_expiry_schedule(
    history: DataFrame, latest_snapshot: DataFrame, as_of: date
) -> DataFrame:
    """Summarise current contracts by client and expiry quarter, with the revenue remaining after each quarter.

    Contracts without an end date are grouped under a null quarter that is treated as the last, so their
    revenue counts as remaining in every other quarter.

    Args:
        latest_snapshot: Valid rows of the latest export. A contract is renewed if it has a later term here.
    """
    end_date = col("contract_end_date")
    latest_start_dates = latest_snapshot.groupBy("contract_id").agg(
        F.max("contract_start_date").alias("last_start")
    )
    unexpired_contracts = (
        get_current_versions(history)
        .filter(end_date.isNull() | (end_date >= as_of))
        .join(latest_start_dates, "contract_id", "left")
    )
    is_renewed = col("last_start") > col("contract_start_date")
    expiry_aggs = {
        "contracts": count("*"),
        "ending_capacity_mw": exact.sum_or_zero("contracted_capacity_mw"),
        "ending_revenue_usd": exact.sum_or_zero("annual_contracted_revenue_usd"),
        "renewed_contracts": count_if(is_renewed),
        "renewed_revenue_usd": exact.sum_or_zero(
            when(is_renewed, col("annual_contracted_revenue_usd"))
        ),
    }
    quarterly_totals = unexpired_contracts.groupBy(
        "client_id", trunc(end_date, "quarter").alias("quarter_start")
    ).agg(*alias_columns(expiry_aggs))
    quarter_window = Window.partitionBy("client_id").orderBy(
        desc_nulls_first("quarter_start")
    )
    remaining_revenue = exact.total(
        "ending_revenue_usd",
        over=quarter_window.rowsBetween(Window.unboundedPreceding, -1),
    )
    return quarterly_totals.withColumn(
        "remaining_revenue_usd", exact.zero_if_null(remaining_revenue)
    )


def client_exposure_groups(contracts: DataFrame) -> DataFrame:
    """Group clients into connected components, linking those that share a plant in any contract row.

    Each plant's clients are linked to its minimum client id rather than pairwise, so the edge count is
    linear rather than quadratic in the number of clients per plant.
    """
    client_plant_pairs = contracts.select("client_id", "plant_id").dropna().distinct()
    min_client_per_plant = client_plant_pairs.groupBy("plant_id").agg(
        F.min("client_id").alias("anchor")
    )
    edges = Saved(
        skew_safe_join(client_plant_pairs, min_client_per_plant, ["plant_id"], "inner")
    ).rows
    components = connected_components(edges, "client_id", "anchor").withColumnRenamed(
        "node", "client_id"
    )

    clients = edges.groupBy("client_id").agg(
        count_if(col("client_id") == col("anchor")).alias("anchored")
    )
    members = clients.join(components, "client_id", "left").withColumn(
        "group_id", coalesce("root", "client_id")
    )
    size_aggs = {"group_clients": count("*"), "group_plants": F.sum("anchored")}
    group_sizes = members.groupBy("group_id").agg(*alias_columns(size_aggs))
    return skew_safe_join(members, group_sizes, ["group_id"]).select(
        "client_id", "group_id", *size_aggs
    )
