"""Test every named query against the sample export, a fuzzed export and an empty export."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from ludomart.registry import has_sql, discover_queries
from tests.builders import write_export
from tests.compare import assert_matches_sql, physical_plan, recording_writes
from tests.odd_export import write_fuzzed_export

QUERIES = discover_queries()

# Status rows, summary rows and the default date dimension are produced even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "refresh_warehouse": 17,
    "refresh_missing_source": 34,
    "gold_change_feed": 26,
    "load_silver": 4,
    "load_metrics": 4,
    "load_gold": 13,
    "validate_silver_data": 16,
    "validate_star_schema": 14,
    "silver_field_coverage": 33,
    "approx_log_cardinality": 1,
    "min_with_default": 1,
    "dim_date": 9530,
    "report_release_trends": 314,
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def run_checks_concurrently(request, check):
    """Run the selected tests' checks in a thread pool, as small queries leave most cores idle."""
    items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check, name)
        for name in (i.callspec.params["name"] for i in items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample_dir):
    sc, plans = spark.sparkContext, defaultdict(list)

    def check(name):
        sc.setLocalProperty("query", name)
        result_df = QUERIES[name](spark, sample_dir)
        assert_matches_sql(result_df, sample_dir, name)
        plan_text = "".join([*plans.pop(name, []), physical_plan(result_df)])
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan_text
        ]

    def record_plan(df):
        if name := sc.getLocalProperty("query"):
            plans[name].append(physical_plan(df))

    with recording_writes(record_plan):
        yield from run_checks_concurrently(request, check)


@pytest.fixture(scope="module")
def odd_checks(request, spark, tmp_path_factory):
    export_dir = write_fuzzed_export(tmp_path_factory.mktemp("odd"))

    def check(name):
        result_df = QUERIES[name](spark, export_dir)
        if has_sql(name):
            assert_matches_sql(result_df, export_dir, name)
        else:
            assert result_df.collect()

    yield from run_checks_concurrently(request, check)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    export_dir = write_export(tmp_path_factory.mktemp("empty"))
    yield from run_checks_concurrently(
        request, lambda name: QUERIES[name](spark, export_dir).collect()
    )


@pytest.mark.parametrize("name", list(QUERIES))
def test_query_handles_empty_input(name, empty_results):
    assert len(empty_results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
