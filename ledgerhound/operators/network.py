"""Graph algorithms on the transfer network: fraud rings, hop distance to known fraud, and fraud exposure.

Two distinct accounts share an edge if either ever booked a transfer with the other. No step collects an account's
neighbours in a single task, so a hub costs no more than the same number of edges spread over many accounts.
The ``pairs`` argument is an edge list from ``extract_transfer_edges`` and may contain duplicates.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from ledgerhound.plans.components import contract_to_stars
from ledgerhound.plans.lineage import materialize, new_temp_path, stage, staging_scope
from ledgerhound.plans.skew import SALT, HotKeys, fits_broadcast, lookup_join

DAMPING = 0.85
PROPAGATION_STEPS = 10
# Lineage truncation interval: at most this many iterations are recomputed after an executor failure.
STEPS_BETWEEN_CUTS = 3
PRUNE_INTERVAL_HOPS = 10


def extract_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Return one edge per transfer between distinct accounts, with ``low`` and ``high`` in code point order."""
    return transactions.filter(
        "own_trans_acct != '' AND own_trans_acct != acct_nbr"
    ).selectExpr(
        "least(acct_nbr, own_trans_acct) AS low",
        "greatest(acct_nbr, own_trans_acct) AS high",
    )


def _to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, low, high, high, low) AS (acct_nbr, neighbour)")


def _filter_edges_by_endpoints(
    pairs: DataFrame, accounts: DataFrame, how: str
) -> DataFrame:
    """Keep edges with both endpoints in ``accounts`` (left_semi) or with neither (left_anti)."""
    filtered_edges = pairs
    for endpoint in ("low", "high"):
        filtered_edges = lookup_join(
            filtered_edges,
            accounts.selectExpr(f"acct_nbr AS {endpoint}"),
            [endpoint],
            how,
            keys_from=pairs,
        )
    return filtered_edges


@contextmanager
def _message_passing(pairs: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that sends each account's row as a message to all of its neighbours.

    Edges are salted on hot keys, partitioned once and cached across iterations, so the join shuffles only accounts.
    """
    edges = _to_bidirectional_edges(pairs)
    hot_keys = HotKeys.find(edges, ["acct_nbr"])
    join_keys = ["acct_nbr", SALT]
    edges = (
        hot_keys.salt(edges, "neighbour")
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def send_messages(accounts: DataFrame) -> DataFrame:
        return (
            edges.join(hot_keys.replicate(accounts), join_keys)
            .drop(*join_keys)
            .withColumnRenamed("neighbour", "acct_nbr")
        )

    try:
        yield send_messages
    finally:
        edges.unpersist()


def _next_frontier(messages: DataFrame, recent_levels: DataFrame) -> DataFrame:
    """Return the newly visited accounts, each with the smallest source ID it received.

    The graph is undirected, so any previously visited account is in the last two BFS levels (``recent_levels``).
    """
    reached_df = messages.groupBy("acct_nbr").agg(
        F.min("nearest_reported").alias("nearest_reported")
    )
    # An anti join would be pushed below the aggregation, where it would process every edge of a hub.
    return reached_df.join(
        recent_levels.select("acct_nbr", "hops"), "acct_nbr", "left"
    ).filter("hops IS NULL")


def compute_hop_distances(pairs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and the nearest source (smallest ID on ties) for every reachable account.

    Runs a multi-source breadth-first search until the frontier is empty, writing each level once. Most accounts
    are reached within a few hops; their edges are then pruned to keep the per-hop cost low on long paths.
    """
    spark = pairs.sparkSession
    levels_dir = new_temp_path(spark, "hop-levels")

    def read_levels(start: int, end: int) -> DataFrame:
        reader = spark.read.schema("acct_nbr string, hops int, nearest_reported string")
        return reader.parquet(
            *(f"{levels_dir}/{hops}" for hops in range(max(start, 0), end + 1))
        )

    def write_level(hops: int, accounts: DataFrame) -> DataFrame:
        accounts.selectExpr(
            "acct_nbr", f"{hops} AS hops", "nearest_reported"
        ).write.parquet(f"{levels_dir}/{hops}")
        return read_levels(hops, hops)

    frontier = write_level(0, sources.withColumn("nearest_reported", col("acct_nbr")))
    pairs = pairs.distinct()
    with staging_scope(spark):
        for start in count(1, PRUNE_INTERVAL_HOPS):
            pairs = stage(pairs)
            with _message_passing(pairs) as send_messages:
                for hops in range(start, start + PRUNE_INTERVAL_HOPS):
                    frontier = write_level(
                        hops,
                        _next_frontier(
                            send_messages(frontier), read_levels(hops - 2, hops - 1)
                        ),
                    )
                    if frontier.isEmpty():
                        return read_levels(0, hops)
            pairs = _filter_edges_by_endpoints(
                pairs, read_levels(start - 1, hops - 1), "left_anti"
            )


def compute_exposure(
    pairs: DataFrame, reported_accounts: DataFrame, num_steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Run personalised PageRank, seeded by reported accounts, on all accounts with an edge. Total rank is conserved."""
    with staging_scope(pairs.sparkSession):
        pairs = stage(pairs.distinct())
        degrees = (
            _to_bidirectional_edges(pairs)
            .groupBy("acct_nbr")
            .agg(F.count("*").alias("degree"))
        )
        accounts = stage(
            degrees.join(
                reported_accounts.withColumn("base", lit(1.0)), "acct_nbr", "left"
            ).fillna(0.0)
        )
        seeds = accounts.filter("base > 0").selectExpr(
            "acct_nbr", "0D AS share", "0 AS links", "base"
        )
        ranks = accounts.withColumn("exposure", col("base"))
        with _message_passing(pairs) as send_messages:
            for step in range(num_steps):
                if step and step % STEPS_BETWEEN_CUTS == 0:
                    ranks = stage(ranks)
                # Every neighbour sends one message, so counting messages recovers the degree without a join.
                ranks = (
                    send_messages(
                        ranks.selectExpr("acct_nbr", "exposure / degree AS share")
                    )
                    .selectExpr("acct_nbr", "share", "1 AS links", "0D AS base")
                    .union(seeds)
                    .groupBy("acct_nbr")
                    .agg(
                        F.sum("links").alias("degree"),
                        F.sum("base").alias("base"),
                        (
                            F.sum("base") * (1 - DAMPING) + F.sum("share") * DAMPING
                        ).alias("exposure"),
                    )
                )
            return materialize(
                ranks.selectExpr(
                    "acct_nbr", "degree", "base > 0 AS is_reported", "exposure"
                )
            )


def find_rings(pairs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Find the connected components of the subgraph induced by ``suspects`` (``acct_nbr``, ``is_reported``)."""
    with staging_scope(pairs.sparkSession):
        suspects = stage(suspects)
        # If the suspects are too large to broadcast, deduplicate the edges before the shuffle join.
        pairs = pairs if fits_broadcast(suspects) else stage(pairs.distinct())
        components = contract_to_stars(
            _filter_edges_by_endpoints(pairs, suspects, "left_semi")
        ).selectExpr("high AS acct_nbr", "low AS ring_id")
        members = suspects.join(components, "acct_nbr", "left").withColumn(
            "ring_id", coalesce("ring_id", "acct_nbr")
        )
        members = stage(members)
        ring_sizes = members.groupBy("ring_id").agg(
            F.count("*").alias("ring_size"),
            count_if("is_reported").alias("ring_reported"),
        )
        joined_df = lookup_join(members, ring_sizes, ["ring_id"], spread="acct_nbr")
        return materialize(
            joined_df.select(
                "acct_nbr", "ring_id", "ring_size", "ring_reported", "is_reported"
            )
        )
