"""Compare each built-in query with its reference SQL on sample, edge-case and empty data."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.archives import make_arrow_table
from tests.comparison import assert_same_rows, plan_of, run_sql
from wattledger.queries.catalog import QUERIES, has_sql, get_reference_sql
from wattledger.sources import scratch, tables
from wattledger.sources.writing import write_measured

ESTIMATES_AND_MODELS = {
    "approx_alarming_equipment",
    "approx_frequent_alarms",
    "approx_heat_rate_quantiles",
    "load_shape_clusters",
    "outage_risk_model",
    "output_forecast",
}
UNSCALABLE_STEPS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# Session and archive fixture names for each scenario.
SCENARIOS = {
    "sample": ("spark", "small_archive"),
    "awkward": ("spark", "awkward_archive"),
    "at scale": ("spark_at_scale", "other_awkward_archive"),
    "empty": ("spark", "empty_archive"),
}


def assert_scalable(df):
    plan = plan_of(df)
    assert not [operator for operator in UNSCALABLE_STEPS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def inspect_written_frames():
    """Check the plan of every DataFrame written to scratch space or a table, since a query may return just a scan of it."""

    def check_and_write(df, *args):
        assert_scalable(df)
        return write_measured(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        for module in (scratch, tables):
            patch.setattr(module, "write_measured", check_and_write)
        yield


@pytest.fixture(scope="module", params=SCENARIOS)
def answers(request):
    """Yield the archive path and, for each selected query, a future of its DataFrame and Arrow table.

    The queries are small, so they run concurrently.
    """
    session, archive_dir = map(request.getfixturevalue, SCENARIOS[request.param])

    def run_query(query):
        result_df = query(session, archive_dir)
        return result_df, result_df.toArrow()

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "answers" in item.fixturenames
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield archive_dir, {
        name: pool.submit(run_query, query)
        for name, query in QUERIES.items()
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql_and_has_scalable_plan(answers, name):
    archive_dir, futures = answers
    result_df, arrow_table = futures[name].result()
    assert_same_rows(arrow_table, run_sql(get_reference_sql(name), archive_dir))
    assert_scalable(result_df)


def test_detects_unscalable_plan_in_intermediate_write(spark):
    with pytest.raises(AssertionError):
        scratch.Saved(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def test_only_estimates_and_models_lack_reference_sql():
    assert {name for name in QUERIES if not has_sql(name)} == ESTIMATES_AND_MODELS


@pytest.mark.parametrize("name", sorted(ESTIMATES_AND_MODELS))
def test_estimates_and_models_return_no_rows_for_empty_input(
    spark, empty_archive, name
):
    assert QUERIES[name](spark, empty_archive).collect() == []


@pytest.mark.parametrize(
    "other",
    [
        [],
        [("b", 1.0)],
        [(None, 1.0)],
        [("a", 1.0001)],
        [("a", None)],
        [("a", math.nan)],
    ],
)
def test_assert_same_rows_detects_differences(other):
    ddl = "name string, value double"
    with pytest.raises(AssertionError):
        assert_same_rows(
            make_arrow_table(ddl, [("a", 1.0), ("a", 1.0)]),
            make_arrow_table(ddl, [("a", 1.0), *other]),
        )
