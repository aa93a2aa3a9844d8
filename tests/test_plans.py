import random
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from ledgerhound.operators.history import with_history
from ledgerhound.plans.lineage import (
    new_temp_path,
    get_shared_folder,
    stage,
    staging_scope,
)
from ledgerhound.plans.ordering import with_rank, with_running_totals
from ledgerhound.plans.skew import (
    BUCKETS_PER_PARTITION,
    HotKeys,
    KeySample,
    lookup_join,
    repartition_if_small,
)
from ledgerhound.sources import files
from tests.support import get_executed_plan, session_settings

NUM_ROWS = 120_000


def largest_partition_share(df):
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows share one key and another third have null keys."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 5000 END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(0, 5000, 2).selectExpr("int(id) AS key", "id * 10 AS value")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(facts, dimension, how):
    salted_df = lookup_join(facts, dimension, ["key"], how, spread="id")
    expected_df = facts.join(dimension, "key", how)
    assert (
        salted_df.toArrow().sort_by("id").to_pydict()
        == expected_df.toArrow().sort_by("id").to_pydict()
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_distributes_hot_keys_across_partitions(facts, dimension):
    assert largest_partition_share(facts.join(dimension, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(lookup_join(facts, dimension, ["key"], spread="id"))
        < 0.22
    )


def key_sample_with_read_counter(facts):
    """Return a shared KeySample of two key columns and an accumulator counting the rows read during sampling."""
    rows_read = facts.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    keys_df = facts.select("key", "id")
    return KeySample(keys_df.mapInArrow(count_rows, keys_df.schema)), rows_read


@pytest.mark.usefixtures("as_if_large")
def test_multiple_lookup_joins_detect_hot_keys_in_one_pass(spark, facts, dimension):
    sample, rows_read = key_sample_with_read_counter(facts)
    with_names_df = lookup_join(
        facts,
        spark.range(NUM_ROWS).withColumn("name", F.hex("id")),
        ["id"],
        keys_from=sample,
    )
    joined_df = lookup_join(
        with_names_df, dimension, ["key"], spread="id", keys_from=sample
    )
    assert largest_partition_share(joined_df) < 0.22
    assert joined_df.count() == rows_read.value == NUM_ROWS


def test_broadcast_lookup_join_skips_sampling(facts, dimension):
    sample, rows_read = key_sample_with_read_counter(facts)
    assert lookup_join(facts, dimension, ["key"], keys_from=sample).count() == NUM_ROWS
    assert rows_read.value == 0


def test_lookup_join_broadcasts_only_small_dimensions(spark, facts, dimension):
    assert "Broadcast" in get_executed_plan(lookup_join(facts, dimension, ["key"]))
    assert "Broadcast" not in get_executed_plan(
        lookup_join(facts, spark.range(10**9).toDF("key"), ["key"])
    )


def test_scan_with_enough_splits_is_not_shuffled(spark, facts):
    staged_df = stage(facts)
    assert "Exchange" in get_executed_plan(repartition_if_small(staged_df, "id"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        assert "Exchange" not in get_executed_plan(
            repartition_if_small(staged_df, "id")
        )


def test_hot_keys_are_bounded_by_partition_count(spark):
    total_buckets = BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert not HotKeys.find(
        spark.range(10**6).selectExpr(f"id % {3 * total_buckets} AS key"), ["key"]
    )
    hot_keys = HotKeys.find(spark.range(10**6).selectExpr("id % 20 AS key"), ["key"])
    assert len(hot_keys.pieces_by_hash) == 20
    assert sum(hot_keys.pieces_by_hash.values()) <= 2 * total_buckets


@pytest.mark.usefixtures("as_if_large")
def test_history_distributes_hot_account_with_null_dates_and_uneven_sequence_numbers(
    spark,
):
    transactions_df = spark.range(NUM_ROWS).selectExpr(
        "id * id * id AS tx_seq",
        "202412 AS data_month",
        "if(id % 2 = 0, 'HOT', string(id % 9001)) AS acct_nbr",
        "int(NULL) AS tx_date",
        "cast(id AS decimal(18,2)) AS tx_amt",
        "int(id div 1000) AS channel_code",
    )
    history_df = with_history(transactions_df)
    assert largest_partition_share(history_df) < 0.22
    assert (
        history_df.filter("acct_nbr = 'HOT' AND channel_changed").count()
        == NUM_ROWS // 1000
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_span_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaab"), position, rng.randrange(-5, 9))
        for position in rng.sample(range(3000), 3000)
    ]
    df = spark.createDataFrame(rows, "side string, place int, amount int")
    totals = (
        with_running_totals(df, [desc("place")], ["amount"], ["side"])
        .orderBy(desc("place"))
        .collect()
    )
    assert len(totals) == len(rows)
    for side in "ab":
        group_rows = [row for row in totals if row.side == side]
        expected = list(accumulate(row.amount for row in group_rows))
        assert [row.amount_so_far for row in group_rows] == expected
        assert {row.amount_total for row in group_rows} == {expected[-1]}


@pytest.mark.usefixtures("as_if_large")
def test_global_rank_is_distributed_across_partitions(spark):
    ranked_df = with_rank(spark.range(NUM_ROWS), [desc("id")])
    assert (
        ranked_df.filter(f"rank = {NUM_ROWS} - id AND group_size = {NUM_ROWS}").count()
        == NUM_ROWS
    )
    assert largest_partition_share(ranked_df) < 0.22


def test_temp_paths_are_unique_and_under_shared_folder(spark):
    assert new_temp_path(spark, "a").startswith(f"{get_shared_folder(spark)}/a-")
    assert new_temp_path(spark, "a") != new_temp_path(spark, "a")


def test_staging_scope_drops_only_tables_staged_inside_it(spark):
    outer_df = stage(spark.range(3))
    with staging_scope(spark):
        scoped_paths = stage(outer_df).inputFiles()
    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
