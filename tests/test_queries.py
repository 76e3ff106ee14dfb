"""Test that queries match their SQL definitions and run on empty tables."""

import inspect
from pathlib import Path

import pytest

from meterloom.catalogue import discover_queries
from meterloom.plans.definitions import load_sql_definition
from tests.compare import assert_frames_equal, get_physical_plan, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name
    for name, query in QUERIES.items()
    if Path(inspect.getfile(query)).with_name(f"{name}.sql").exists()
]
EMPTY_INPUT_ROW_COUNTS = {"dq_summary": 1, "spike_threshold_sweep": 12}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    tables_dir = f"{data_root}/sf0.001"
    result_df = QUERIES[name](spark, tables_dir)
    assert_frames_equal(result_df, run_sql(load_sql_definition(name), tables_dir))
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "NestedLoop" not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_input_plans(
    spark, awkward_dir, tiny_groups, set_option, name
):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    expected = run_sql(load_sql_definition(name), awkward_dir)
    assert expected.num_rows > 0
    assert_frames_equal(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
