import random
import re

import pytest

from ledgerhound.llm import decontamination, jobs
from ledgerhound.llm.decontamination import (
    BenchmarkIndex,
    MatchRule,
    split_benchmark,
    flag_contamination,
)
from tests.llm.support import make_documents_df, random_text, with_clashing_columns
from tests.support import read_table_rows


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def min_edit_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        next_costs = [i]
        for j, text_char in enumerate(text):
            next_costs.append(
                min(
                    costs[j] + (pattern_char != text_char),
                    costs[j + 1] + 1,
                    next_costs[-1] + 1,
                )
            )
        costs = next_costs
    return min(costs)


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "b" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "rule",
    [MatchRule(), MatchRule(segment_chars=30, min_chars=12, error_rate=0.2, q=3)],
)
def test_index_search_matches_brute_force_alignment(rule, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_HITS", 200)
    monkeypatch.setattr(decontamination, "MAX_BANDS", 50)
    rng = random.Random(2)
    items = {
        str(size): "".join(rng.choices("abcd", k=size)) for size in (10, 26, 64, 100)
    }
    texts = [
        "c" * rng.randrange(20)
        + apply_random_edits(
            rng.choice(list(items.values())) * 2, rng.randrange(20), rng
        )[:110]
        for _ in range(90)
    ]
    results = list(
        BenchmarkIndex(items.items(), rule).search(text.encode() for text in texts)
    )
    for text, matches in zip(texts, results, strict=True):
        expected = {}
        for item_id, item_text in items.items():
            starts = (
                range(max(len(item_text) - rule.segment_chars, 0) + 1)
                if len(item_text) >= rule.min_chars
                else []
            )
            segments = [
                item_text[start : start + rule.segment_chars] for start in starts
            ]
            edits = min(
                (min_edit_distance(segment, text) for segment in segments), default=None
            )
            if segments and edits <= rule.edit_budget(len(segments[0])):
                expected[item_id] = edits
        assert {item_id: edits for item_id, _, _, edits in matches} == expected
    assert 20 < sum(map(bool, results)) < 80


@pytest.mark.parametrize("edits", [0, 6, 7])
def test_segment_match_is_independent_of_offset_in_item(edits):
    # The benchmark item and its corrupted segments are synthetic.
    item = "".join(random.Random(4).choices("abcdefghijklmnop", k=200))
    segments = [list(item[start : start + 64]) for start in range(len(item) - 63)]
    for segment in segments:
        segment[7 : 8 * edits : 8] = "z" * edits
    texts = [f"{'x' * 20}{''.join(segment)}{'y' * 20}".encode() for segment in segments]
    expected = [("1", 20 + edits, 84 - edits, edits)] if edits <= 6 else []
    assert list(BenchmarkIndex([("1", item)], MatchRule()).search(texts)) == [
        expected
    ] * len(texts)


def test_search_ignores_case_punctuation_and_whitespace_and_returns_offsets():
    item = "Which planet of the solar system has the most moons, and who was the first to see four of them? Élan!"
    reformatted = item.upper().replace(" ", " ,\n ")
    text = f"{random_text(1, 20_000)} {reformatted} {random_text(2)}"
    ((match,),) = BenchmarkIndex([("7", item)], MatchRule()).search([text.encode()])
    assert (match[0], text[match[1] : match[2]], match[3]) == (
        "7",
        reformatted.rstrip("!"),
        0,
    )


def test_matches_do_not_cross_documents():
    item = random_text(3, 40)[:64].strip()
    assert list(
        BenchmarkIndex([("1", item)], MatchRule()).search(
            [item[:32].encode(), item[32:].encode()]
        )
    ) == [[], []]


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_handles_edge_case_rows_with_single_or_multiple_blocks(
    spark, odd_rows, block_bytes
):
    suffix = odd_rows[10][1][-200:]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, random_text(5)),
            (1, random_text(5)),
            (2, suffix),
            (None, suffix),
            (3, None),
            (4, "one"),
        ],
    )
    docs_df = with_clashing_columns(
        make_documents_df(spark, odd_rows), "row", "digest", "Matches"
    )
    result = flag_contamination(
        docs_df, benchmark_df, block_bytes=block_bytes
    ).collect()
    assert len(result) == len(odd_rows)
    for row in result:
        expected = (
            ["1"]
            if row.text == random_text(5)
            else [None, "2"] if row.doc_id in (6, 7) else []
        )
        assert ([match["item"] for match in row.matches], row.contaminated) == (
            expected,
            bool(expected),
        )
        assert row["row"] == row.digest == "theirs"


def test_block_size_is_bounded_with_skewed_item_ids(spark):
    rows = [(i if i < 5 else None, random_text(i, 20)) for i in range(40)]
    blocks = [
        block_df.collect()
        for block_df in split_benchmark(make_benchmark_df(spark, rows * 2), 1_000)
    ]
    assert sorted(row.text.decode() for block in blocks for row in block) == sorted(
        text for _, text in rows
    )
    max_item_bytes = max(len(text.encode()) for _, text in rows)
    assert all(
        sum(len(row.text) for row in block) < 1_000 + max_item_bytes for block in blocks
    )


@pytest.mark.usefixtures("as_if_large")
def test_item_split_across_blocks_yields_same_single_match(spark):
    first = random_text("first", 20)
    second = random_text("second", 20)
    benchmark_df = make_benchmark_df(spark, [(1, first), (1, second)])
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{first} {random_text(1)} {second}"),
            (2, second),
            (3, second),
            (4, random_text(4)),
        ],
    )
    single_block, multi_block = (
        sorted(flag_contamination(docs_df, benchmark_df, block_bytes=size).collect())
        for size in (1_000, 50)
    )
    assert single_block == multi_block
    assert [len(row.matches) for row in multi_block] == [1, 1, 1, 0]


def test_handles_empty_inputs(spark):
    assert (
        flag_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, random_text(1))]),
        ).collect()
        == []
    )
    assert (
        not flag_contamination(
            make_documents_df(spark, [(1, random_text(1))]),
            make_benchmark_df(spark, []),
        )
        .first()
        .contaminated
    )


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    def normalise_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalise_text(row) for row in read_table_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalise_text(row)
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            jobs.benchmark_contamination(spark, sample_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
