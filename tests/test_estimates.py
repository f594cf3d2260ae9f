"""Tests that sketch-based queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import run_sql
from wattledger.queries import maintenance
from wattledger.reports import alarms


@pytest.fixture(params=["medium_archive", "awkward_archive"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_exact_results(query, folder):
    """Run the query and return its rows keyed by their first two columns."""
    rows = [tuple(row.values()) for row in run_sql(query, folder).to_pylist()]
    return {row[:2]: row[2:] for row in rows}


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    expected = get_exact_results(
        """SELECT if(grouping(plant_id) = 1, 'fleet', 'plant'), plant_id, list_sort(list(heat_rate_btu_kwh))
        FROM scada_plant_hourly WHERE plant_id IS NOT NULL AND heat_rate_btu_kwh BETWEEN 7000 AND 15000
        GROUP BY ROLLUP (plant_id)""",
        folder,
    )
    for row in maintenance.approx_heat_rate_quantiles(spark, folder).collect():
        (values,) = expected.pop(row[:2])
        assert (
            row.readings == len(values)
            and values[0] <= row.p05 <= row.p50 <= row.p95 <= values[-1]
        )
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1
    assert not expected


def test_distinct_equipment_counts_are_within_five_percent(spark, folder):
    expected = get_exact_results(
        """SELECT if(upper(severity) IN ('CRITICAL', 'WARNING', 'INFO'), upper(severity), 'UNKNOWN'), period,
            count(*), count(DISTINCT equipment_id)
        FROM (SELECT *, unnest(['ALL', strftime(alarm_timestamp, '%Y-%m')]) AS period FROM scada_equipment_alarms)
        WHERE equipment_id IS NOT NULL AND alarm_timestamp IS NOT NULL GROUP BY 1, 2""",
        folder,
    )
    for row in maintenance.approx_alarming_equipment(spark, folder).collect():
        alarm_count, equipment_count = expected.pop(row[:2])
        assert row.alarms == alarm_count and abs(
            row.approx_equipment - equipment_count
        ) <= max(2, 0.05 * equipment_count)
    assert not expected


def assert_frequent_pairs(result_df, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row[:2]: row[2:] for row in result_df.collect()}
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for pair, (estimate, reported_total) in estimates.items():
        assert (
            reported_total == total
            and abs(estimate - exact_counts[pair])
            <= 0.001 * total
            <= exact_counts[pair]
        )


def test_frequent_alarms_include_all_frequent_pairs_and_exclude_rare_pairs(
    spark, folder
):
    pair_counts = get_exact_results(
        """SELECT plant_id, alarm_code, count(*) FROM scada_equipment_alarms
        WHERE plant_id IS NOT NULL AND alarm_code IS NOT NULL GROUP BY ALL""",
        folder,
    )
    assert_frequent_pairs(
        maintenance.approx_frequent_alarms(spark, folder),
        {pair: n for pair, (n,) in pair_counts.items()},
    )


def test_error_bounds_hold_when_sketch_capacity_is_exceeded(spark):
    alarms_df = spark.range(300_000, numPartitions=5).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1500 IN (1, 2, 4) THEN 'just frequent'
            WHEN id % 1500 = 5 THEN 'rare' ELSE string(id) END AS plant_id""",
        "'X' AS alarm_code",
        "string(id) AS equipment_id",
        "'INFO' AS severity",
        "TIMESTAMP_NTZ '2024-01-01' AS alarm_timestamp",
    )
    assert_frequent_pairs(
        alarms.approx_frequent_alarms(alarms_df),
        {("hot", "X"): 100_000, ("just frequent", "X"): 600, ("rare", "X"): 200}
        | dict.fromkeys(range(199_200), 1),
    )
    equipment_counts = [
        row.approx_equipment
        for row in alarms.approx_alarming_equipment(alarms_df).collect()
    ]
    assert equipment_counts == pytest.approx([300_000] * 2, rel=0.05)
