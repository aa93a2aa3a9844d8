"""Tests for detecting duplicate transactions and conflicting list rows in synthetic tables."""

import pytest
from ledgerhound.operators.lists import get_conflicting_rows
from tests.support import get_executed_plan, session_settings


def test_few_conflicts_in_large_list_avoid_sort_merge_join(spark):
    accounts_df = spark.range(50_001).selectExpr(
        "202412 AS data_month", "string(id % 50000) AS acct_nbr", "id AS cust_id"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        conflicts_df = get_conflicting_rows(accounts_df, "acct_nbr")
        assert "SortMergeJoin" not in get_executed_plan(conflicts_df)
        assert sorted(conflicts_df.collect()) == [
            (202412, "0", 0),
            (202412, "0", 50_000),
        ]
