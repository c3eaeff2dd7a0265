"""Compare every query that can be expressed in SQL with its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from creditmart.queries import (
    audits,
    audits_sql,
    defaults,
    defaults_sql,
    deliveries,
    deliveries_sql,
    layers,
    layers_sql,
    portfolio,
    portfolio_sql,
    steps,
    steps_sql,
    updates,
    updates_sql,
)
from tests.compare import assert_matches_sql, connect
from tests.odd_exports import write_edge_case_exports, write_empty_exports

MODULES = {
    layers: layers_sql,
    updates: updates_sql,
    deliveries: deliveries_sql,
    audits: audits_sql,
    portfolio: portfolio_sql,
    defaults: defaults_sql,
    steps: steps_sql,
}
QUERIES = {
    name: (query, getattr(sql_module, name.upper()))
    for module, sql_module in MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith(("_", "approx_"))
}

# Queries that write tables or must return rows even when the input is empty.
EMPTY_EXPORT_QUERIES = (
    "snapshot_rerun",
    "loan_corrections_upsert",
    "feature_store_refresh",
    "feature_rollback",
    "label_preview",
    "customer_erasure",
    "label_store_sync",
    "financials_history",
    "bucketed_feature_store",
    "point_in_time_features",
    "folder_scan",
    "snapshot_calendar",
    "cleaning_repair_audit",
    "cast_failure_audit",
    "financials_stability",
    "roll_rate_projection",
    "time_to_default",
    "default_rate_by_month",
    "label_threshold_grid",
    "feature_label_correlation",
)
CASES = [
    *(("odd", name) for name in QUERIES),
    *(("empty", name) for name in EMPTY_EXPORT_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Yield a future per selected case. Cases run in a thread pool because one small query leaves most cores idle."""
    export_dirs = {
        "odd": write_edge_case_exports(
            data_dir / "sf0.01", tmp_path_factory.mktemp("odd")
        ),
        "empty": write_empty_exports(
            data_dir / "sf0.001", tmp_path_factory.mktemp("empty")
        ),
    }

    def compare_with_sql(dataset, query_name):
        query, reference_sql = QUERIES[query_name]
        assert_matches_sql(
            query(spark, str(export_dirs[dataset])),
            connect(export_dirs[dataset]),
            reference_sql,
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
