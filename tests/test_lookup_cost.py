"""Tests that the per-row cost of a key lookup does not grow with the number of keys."""

from haulsight.operators.joins import filter_by_keys
from haulsight.session import materialize
from tests.comparison import assert_rows_equal, get_query_plan


def test_filter_by_many_keys_uses_single_inset_predicate(spark, large_plans):
    terms_df = materialize(
        spark.range(2000).selectExpr("concat('w', nullif(id, 0)) AS term")
    )
    filtered_df = filter_by_keys(
        terms_df,
        spark.range(0, 2500, 5).selectExpr("concat('w', nullif(id, 0)) AS term"),
    )
    assert "INSET" in get_query_plan(filtered_df) and "Or(In(" not in get_query_plan(
        filtered_df
    )
    assert_rows_equal(filtered_df, [(f"w{i}",) for i in range(5, 2000, 5)])
