"""Test that every query with a reference SQL statement matches DuckDB's result for that statement."""

import re

import pytest

from meterhouse.catalog import all_queries
from meterhouse.statements import statement, statement_names
from tests.support import assert_matches_sql, get_query_plan


@pytest.mark.parametrize("name", statement_names())
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = all_queries()[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, statement(name))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", get_query_plan(result_df)
    )


@pytest.mark.parametrize("either_join", ["shuffled"], indirect=True)
@pytest.mark.parametrize(
    "name", ["fare_outliers_by_route", "reissue_diff", "resent_trip_groups"]
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, either_join, awkward_dir, name
):
    assert_matches_sql(
        all_queries()[name](spark, awkward_dir), awkward_dir, statement(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "fares_by_distance_decile",
        "fastest_zone_paths",
        "load_delivery_register",
        "rerun_months",
        "resent_trip_groups",
        "revenue_cube",
        "stream_star_schema",
        "stream_zone_busy_spells",
        "upsert_corrected_trips",
        "weekday_hour_demand",
        "zone_rolling_revenue",
    ],
)
def test_query_matches_reference_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, empty_dir), empty_dir, statement(name)
    )


@pytest.mark.parametrize("name", sorted(set(all_queries()) - set(statement_names())))
def test_query_without_reference_sql_returns_no_rows_on_empty_input(
    spark, empty_dir, name
):
    assert all_queries()[name](spark, empty_dir).collect() == []
