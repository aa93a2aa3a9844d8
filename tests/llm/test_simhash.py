import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from ledgerhound.llm import hamming, jobs, simhash
from ledgerhound.plans.lineage import stage
from tests.llm.support import make_documents_df, random_text, with_clashing_columns
from tests.support import get_executed_plan, read_table_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in fingerprints}
    components = reference_components(
        distinct_fingerprints, find_close_pairs(distinct_fingerprints, 2)
    )
    for doc_id, fp in fingerprints:
        ids = (
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp] and other_id is not None
        )
        yield doc_id, fp, min(ids, default=None)


def test_allocates_lowest_cost_valid_thresholds():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(3, 5, 200)) ** 3, axis=1
    )
    candidates = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 3 - 3 + 1
    ]
    allocations = hamming.allocate_thresholds(costs).T
    for row, thresholds in enumerate(allocations):
        assert tuple(thresholds) == min(
            candidates, key=lambda choice: costs[range(3), np.add(choice, 1), row].sum()
        )
    assert allocations.min() == -1


def test_correlated_bits_share_a_partition():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 5_000, np.uint64)
    correlated_mask = np.uint64(sum(1 << bit for bit in range(0, 64, 7)))
    fingerprints = np.where(
        fingerprints & 1,
        fingerprints | correlated_mask,
        fingerprints & ~correlated_mask,
    )
    groups = hamming.group_bits(
        hamming._count_bit_cooccurrences(fingerprints).reshape(65, 65), 3
    )
    assert sorted(bit for group in groups for bit in group) == list(range(64))
    assert set(range(0, 64, 7)) <= set(groups[0])


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 64), (1, 4), (2, 4), (2, 900), (3, 4)]
)
def test_connected_components_match_all_pairs_comparison(spark, distance, max_bucket):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5)))
        for _ in range(700)
    )
    fingerprints = {
        (rng.choice([centres[0], rng.choice(centres)]) ^ mask) - 2**63
        for mask in flip_masks
    }
    fingerprints_df = stage(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    )
    edges = hamming.link_fingerprints(fingerprints_df, distance, max_bucket).collect()
    assert all(find_close_pairs(edge, distance) for edge in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force_for_chains_duplicates_and_edge_cases(
    spark, odd_rows, monkeypatch
):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 100)
    words = random_text("drifting", 1_300).split()
    rows = odd_rows + [
        (300 - offset, " ".join(words[offset : offset + 1_200])) for offset in range(80)
    ]
    rows += [
        (1_000 + i, random_text("copied").upper() if i % 2 else random_text("copied"))
        for i in range(60)
    ]
    actual = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert Counter(
        (doc_id, fp % 2**64, cluster_id) for doc_id, fp, cluster_id in actual
    ) == Counter(brute_force_clusters(rows))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, random_text(1)),
        (2, random_text(1)),
        (2, random_text(1)),
        (None, random_text(1)),
        (2, random_text(2)),
        (None, random_text(3)),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*rows, (8, None), (9, " ")]),
        "identity",
        "copy",
        "root",
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (2, random_text(1)),
        (2, random_text(2)),
        (None, random_text(3)),
        (8, None),
    ]
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)


@pytest.mark.usefixtures("as_if_large")
def test_shuffles_text_once_after_map_side_deduplication(spark):
    deduped_df = simhash.drop_near_duplicates(
        make_documents_df(spark, [(1, random_text(1))] * 50 + [(2, random_text(2))])
    )
    # Expect one exchange for the texts and one for the keys of the retained rows.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(\D*identity", get_executed_plan(deduped_df)
            )
        )
        == 2
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(deduped_df))
    assert sorted(deduped_df.collect()) == [(1, random_text(1)), (2, random_text(2))]


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", cluster_id)
        for doc_id, fp, cluster_id in brute_force_clusters(rows)
    ]
    assert sorted(jobs.simhash_groups(spark, tiny_dir).collect()) == sorted(expected)
