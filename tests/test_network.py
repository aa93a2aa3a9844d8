import random
from itertools import pairwise

import pytest

from ledgerhound.jobs import network
from tests.support import write_tables


def make_transfer_rows(edges):
    return [
        {"tx_seq": tx_seq, "acct_nbr": src, "own_trans_acct": dst}
        for tx_seq, (src, dst) in enumerate(edges)
    ]


def make_watchlist_rows(accounts):
    return [{"acct_nbr": account} for account in accounts]


def test_long_chain_and_hub_each_form_one_ring(spark, tmp_path):
    chain = random.Random(2).sample([f"C{i:04d}" for i in range(1_000)], 1_000)
    spokes = [f"S{i:04d}" for i in range(5_000)]
    edges = [
        *pairwise(chain),
        *(("hub", spoke) for spoke in spokes),
        ("hub", "innocent"),
        ("innocent", chain[0]),
    ]
    risk_rows = [
        {"acct_nbr": account, "fraud_prob": 0.9}
        for account in [*chain, *spokes, "alone"]
    ]
    risk_rows.append({"acct_nbr": "innocent", "fraud_prob": 0.5})
    data_dir = write_tables(
        tmp_path,
        bank_txns=make_transfer_rows(edges),
        saved_risk=risk_rows,
        watchlist=make_watchlist_rows(["hub", "S0007"]),
    )
    rings_df = (
        network.suspect_rings(spark, data_dir)
        .groupBy("ring_id", "ring_size", "ring_reported")
        .count()
    )
    assert sorted(rings_df.collect()) == [
        ("C0000", 1_000, 0, 1_000),
        ("S0000", 5_001, 2, 5_001),
        ("alone", 1, 0, 1),
    ]


def test_hop_distance_traverses_full_chain_and_breaks_ties_by_lowest_source(
    spark, tmp_path
):
    chain = [f"C{i}" for i in range(20)]
    edges = [
        ("b", "C0"),
        ("C0", "a"),
        *pairwise(chain),
        ("apart", "elsewhere"),
        ("a", ""),
        ("a", None),
    ]
    data_dir = write_tables(
        tmp_path,
        bank_txns=make_transfer_rows(edges),
        watchlist=make_watchlist_rows(["b", "a", "idle", None]),
    )
    expected = [(account, 0, account) for account in ("a", "b", "idle")] + [
        (account, hops, "a") for hops, account in enumerate(chain, 1)
    ]
    assert sorted(network.watchlist_hop_distance(spark, data_dir).collect()) == sorted(
        expected
    )


def test_single_step_risk_propagation_matches_expected_exposure(spark, tmp_path):
    edges = [("a", "b"), ("b", "a"), ("a", "c"), ("c", "d")]
    data_dir = write_tables(
        tmp_path,
        bank_txns=make_transfer_rows(edges),
        watchlist=make_watchlist_rows(["a", "idle"]),
    )
    exposure = dict(
        network.risk_propagation(spark, data_dir, steps=1)
        .select("acct_nbr", "exposure")
        .collect()
    )
    assert exposure == pytest.approx({"a": 0.15, "b": 0.425, "c": 0.425, "d": 0})
