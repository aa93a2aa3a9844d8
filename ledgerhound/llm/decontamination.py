"""Detect benchmark contamination in documents, tolerating case changes, punctuation changes and minor edits.

A segment starts at every character of a benchmark item. By the q-gram lemma, text within k edits of a segment of n
characters shares at least n + 1 - (k + 1) q of its q-grams, all on k + 1 neighbouring diagonals. Shared q-grams are
therefore counted in a sliding window over overlapping bands of diagonals, and only the segments that reach this
threshold are aligned (Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a
given length", 2006).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    inline,
    sha2,
    size,
    spark_partition_id,
    struct,
)

from ledgerhound.llm.arrays import expand_ranges, merge_spans, run_starts
from ledgerhound.llm.columns import other_columns, text_bytes, with_text_fields
from ledgerhound.llm.ngrams import CHUNK_SIZE, TextNormalizer, code_points, ngram_hashes
from ledgerhound.plans.lineage import stage
from ledgerhound.plans.ordering import with_running_totals
from ledgerhound.plans.skew import lookup_join

BENCHMARK_BLOCK_BYTES = 1 << 20
# Text with more than MAX_HITS q-gram hits is split in half recursively. Bands are aligned in batches of MAX_BANDS.
MAX_HITS, MAX_BANDS = 1 << 20, 1 << 13

_MATCHES_SCHEMA = (
    "matches array<struct<item: string, start: long, end: long, edits: int>>"
)


@dataclass(frozen=True)
class MatchRule:
    """Fuzzy matching parameters. A document is contaminated if it matches any item segment within its edit budget.

    Lengths are in characters, after lowercasing and collapsing non-alphanumeric runs to single spaces. Every substring
    of length ``segment_chars`` is a segment, and a shorter item is a single segment. Items shorter than ``min_chars``
    never match, because they are indistinguishable from ordinary text.
    """

    segment_chars: int = 64
    min_chars: int = 24
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if (
            not 0 < self.q <= self.min_chars <= self.segment_chars
            or not 0 <= self.error_rate < 1
        ):
            raise ValueError(
                "a match rule needs 0 < q <= min_chars <= segment_chars and an error rate below 1"
            )

    def edit_budget(self, length: int) -> int:
        """Return the maximum edit distance: ``error_rate * length``, capped so a match shares at least q q-grams."""
        return max(min(int(self.error_rate * length), (length + 1) // self.q - 2), 0)


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[:, start : start + MAX_BANDS]
        for start in range(0, rows.shape[1], MAX_BANDS)
    )


def _merge_spans_by_key(spans: np.ndarray) -> np.ndarray:
    """Aggregate stacked (key, start, end, edits) arrays by key, taking the min start, max end and min edits."""
    keys, starts, ends, edits = spans[:, np.argsort(spans[0])]
    offsets = np.flatnonzero(run_starts(keys))
    group_min = np.minimum.reduceat
    group_max = np.maximum.reduceat
    return np.stack(
        [
            keys[offsets],
            group_min(starts, offsets),
            group_max(ends, offsets),
            group_min(edits, offsets),
        ]
    )


class BenchmarkIndex:
    """Inverted index from q-gram hashes to offsets in the concatenated benchmark items."""

    def __init__(self, items: Iterable[tuple[str, str]], rule: MatchRule):
        self.rule, self.fold = rule, TextNormalizer("LMN")
        self.items, texts = [], []
        for item_id, text in items:
            symbols = self.fold(code_points(f" {text} "))[0][1:-1]
            if len(symbols) >= rule.min_chars:
                self.items.append(item_id)
                texts.append(symbols)
        sizes = np.array([len(text) for text in texts], np.int64)
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.symbols = np.zeros((sizes + 1).sum(), np.uint32)
        for start, text in zip(self.starts, texts, strict=True):
            self.symbols[start : start + len(text)] = text
        self.lengths = np.minimum(sizes, rule.segment_chars)
        self.last_starts = self.starts + sizes - self.lengths
        self.budgets = np.array(
            [rule.edit_budget(length) for length in self.lengths.tolist()], np.int64
        )
        self.needed = self.lengths + 1 - (self.budgets + 1) * rule.q

        # Bands start every ``band_step`` diagonals and overlap by the max edit budget, so each match fits in one band.
        self.overlap = rule.edit_budget(rule.segment_chars)
        self.band_bits = (2 * self.overlap).bit_length()
        self.band_step = 1 << self.band_bits

        offsets = expand_ranges(self.starts, sizes - rule.q + 1)
        self.bits = min(len(offsets).bit_length() + 4, 22)
        buckets = self._buckets(self.symbols)[offsets]
        self.postings = offsets[np.argsort(buckets, kind="stable")]
        self.bounds = np.append(
            0, np.cumsum(np.bincount(buckets, minlength=1 << self.bits))
        ).astype(np.int32)
        self.occupied = np.diff(self.bounds) > 0

    def _buckets(self, symbols: np.ndarray) -> np.ndarray:
        return ngram_hashes(symbols, self.rule.q)[-1] >> (32 - self.bits)

    def _items_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, offsets, "right") - 1

    def _dense_runs(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open ranges of segment starts that reach the q-gram hit threshold.

        ``hits`` must be sorted. Both the hits and the returned bounds are packed (band, offset) values.
        """
        window = self.rule.segment_chars - self.rule.q
        min_hits = self.needed.min(initial=self.rule.segment_chars)
        shifted_hits = hits[min_hits - 1 :]
        first_idx = np.flatnonzero(shifted_hits - hits[: len(shifted_hits)] <= window)
        offsets = hits[first_idx] & 0xFFFFFFFF
        bands = hits[first_idx] - offsets
        item_idx = self._items_at(offsets)
        last_idx = first_idx + self.needed[item_idx] - 1
        ends = hits.take(last_idx, mode="clip") - bands + self.rule.q
        low = np.maximum(ends - self.lengths[item_idx], self.starts[item_idx])
        high = np.minimum(offsets, self.last_starts[item_idx])
        has_enough_hits = (last_idx < len(hits)) & (low <= high)
        return merge_spans(
            (bands + low)[has_enough_hits], (bands + high + 1)[has_enough_hits]
        )

    def _runs(self, symbols: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield runs of candidate segments for ``start:end`` as stacked (offset, count, lowest diagonal) arrays."""
        max_match_len = self.rule.segment_chars + self.overlap
        buckets = self._buckets(symbols[start : end + max_match_len])
        positions = np.flatnonzero(self.occupied.take(buckets))
        posting_starts = self.bounds[buckets[positions]]
        counts = self.bounds[buckets[positions] + 1] - posting_starts
        if counts.sum() > MAX_HITS and end - start > max_match_len:
            yield from self._runs(symbols, start, (start + end) // 2)
            yield from self._runs(symbols, (start + end) // 2, end)
            return
        # Shift the diagonals to be positive, so that a band and an offset can be packed into one integer.
        diagonal_shift = len(self.symbols) + self.band_step
        offsets = self.postings[expand_ranges(posting_starts, counts)]
        diagonals = np.repeat(positions + diagonal_shift, counts) - offsets
        hits = diagonals >> self.band_bits << 32 | offsets
        hits = np.append(
            hits,
            hits.compress(diagonals & (self.band_step - 1) < self.overlap) - (1 << 32),
        )
        hits.sort()
        low, high = self._dense_runs(hits)
        yield np.stack(
            [
                low & 0xFFFFFFFF,
                high - low,
                (low >> 32 << self.band_bits) + start - diagonal_shift,
            ]
        )

    def _align(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        bands: np.ndarray,
    ) -> np.ndarray:
        """Compute the banded edit distance of each item substring per end diagonal. Exact within the edit budget."""
        width = self.band_step + self.overlap
        max_length = lengths.max()
        positions = bands + offsets + np.arange(max_length + width)[:, None]
        text = np.where(
            (positions >= 0) & (positions < len(symbols)),
            symbols.take(positions, mode="clip"),
            0,
        )
        patterns = self.symbols.take(
            offsets + np.arange(max_length)[:, None], mode="clip"
        )
        costs, distances = np.zeros(
            (2, width, len(offsets)), np.min_scalar_type(2 * self.rule.segment_chars)
        )
        gaps = [1 << bit for bit in range(self.overlap.bit_length())]
        for row, pattern_symbols in enumerate(patterns):
            prev_costs = costs
            costs = costs + (text[row : row + width] != pattern_symbols)
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for gap in gaps:
                np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
            finished_idx = np.flatnonzero(lengths == row + 1)
            distances[:, finished_idx] = costs[:, finished_idx]
        return distances

    def _candidates(
        self, symbols: np.ndarray, runs: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (offset, lowest diagonal) for the segments in ``runs`` that need a full alignment.

        Adjacent segments share a common substring. If it alone exceeds the edit budget, the whole group is pruned.
        """
        offsets, counts, bands = runs
        stride = (self.rule.segment_chars + 1) // 2
        splits = (counts + stride - 1) // stride
        run = np.repeat(np.arange(len(splits)), splits)
        shifts = expand_ranges(np.zeros_like(splits), splits) * stride
        groups = np.stack(
            [
                offsets[run] + shifts,
                np.minimum(counts[run] - shifts, stride),
                bands[run],
            ]
        )
        for offsets, counts, bands in _iter_batches(groups):
            item_idx = self._items_at(offsets)
            edits = self._align(
                symbols,
                offsets + counts - 1,
                self.lengths[item_idx] - counts + 1,
                bands,
            ).min(axis=0)
            counts = np.where(edits <= self.budgets[item_idx], counts, 0)
            yield from _iter_batches(
                np.stack([expand_ranges(offsets, counts), np.repeat(bands, counts)])
            )

    def _spans(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        offsets: np.ndarray,
        bands: np.ndarray,
    ) -> np.ndarray:
        """Return stacked (key, start, end, edits) arrays for all alignments within their edit budget.

        The key packs the document and item indices. Each span is trimmed by its edit distance at both ends, so that
        segments extending past the copied text do not widen the match.
        """
        item_idx = self._items_at(offsets)
        costs = self._align(symbols, offsets, self.lengths[item_idx], bands)
        diagonals, match_idx = np.nonzero(costs <= self.budgets[item_idx])
        edits = costs[diagonals, match_idx]
        lengths = self.lengths[item_idx[match_idx]]
        starts = (bands + offsets)[match_idx] + diagonals
        doc_idx = np.searchsorted(bounds, starts + (lengths - 1) // 2, "right") - 1
        return np.stack(
            [
                doc_idx << 32 | item_idx[match_idx],
                starts + edits,
                starts + lengths - edits,
                edits,
            ]
        )

    def _search_together(self, texts: list[str]) -> list[list[tuple]]:
        """Search a batch of texts, concatenated with padding longer than the edit budget so no match can cross it."""
        normalized, offset_maps = zip(
            *(self.fold(code_points(text)) for text in texts), strict=True
        )
        padding = np.zeros(self.overlap + 1, np.uint32)
        symbols = np.concatenate(
            [part for text in normalized for part in (text, padding)]
        )
        bounds = np.cumsum([0, *(len(text) + len(padding) for text in normalized)])
        spans = np.empty((4, 0), np.int64)
        for start in range(0, len(symbols), CHUNK_SIZE):
            for runs in self._runs(symbols, start, start + CHUNK_SIZE):
                for offsets, bands in self._candidates(symbols, runs):
                    spans = _merge_spans_by_key(
                        np.hstack([spans, self._spans(symbols, bounds, offsets, bands)])
                    )

        matches: list[dict] = [{} for _ in texts]
        for key, start, end, edits in spans.T.tolist():
            doc_idx, item_id = key >> 32, self.items[key & 0xFFFFFFFF]
            start, last = (
                offset_maps[doc_idx]
                .take(np.array([start, end - 1]) - bounds[doc_idx], mode="clip")
                .tolist()
            )
            existing = matches[doc_idx].get(item_id, (start, last + 1, edits))
            matches[doc_idx][item_id] = (
                min(existing[0], start),
                max(existing[1], last + 1),
                min(existing[2], edits),
            )
        return [
            [(item_id, *span) for item_id, span in doc_matches.items()]
            for doc_matches in matches
        ]

    def search(self, texts: Iterable[bytes]) -> Iterator[list[tuple]]:
        """Yield a list for each text, with one (item, start, end, edits) tuple per matched benchmark item."""
        batch, batch_bytes = [], 0
        for text in texts:
            batch.append(text.decode("utf-8", "replace"))
            batch_bytes += len(text)
            if batch_bytes >= 8 * CHUNK_SIZE:
                yield from self._search_together(batch)
                batch, batch_bytes = [], 0
        if batch:
            yield from self._search_together(batch)


def _with_matches(docs: DataFrame, items: DataFrame, rule: MatchRule) -> DataFrame:
    index = BenchmarkIndex(
        (
            (item_id, text.decode("utf-8", "replace"))
            for item_id, text in items.collect()
        ),
        rule,
    )
    return with_text_fields(
        docs, lambda batch: zip(index.search(batch)), _MATCHES_SCHEMA
    )


def split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and split them into blocks.

    A block may exceed ``block_bytes``, but by less than one item, even when many items share an id.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    with_sizes = items.selectExpr(
        "*", "length(text) + coalesce(octet_length(item_id), 0) AS size"
    )
    if (with_sizes.select(F.sum("size")).first()[0] or 0) <= block_bytes:
        return [items]
    assigned = with_running_totals(with_sizes, ["item_id", "text"], ["size"])
    assigned = stage(
        assigned.selectExpr(
            *items.columns, f"(size_so_far - size) div {block_bytes:d} AS block"
        )
    )
    block_ids = sorted(assigned.select("block").distinct().collect())
    return [
        assigned.filter(col("block") == block_id).drop("block")
        for (block_id,) in block_ids
    ]


def _with_blockwise_matches(
    docs: DataFrame, blocks: list[DataFrame], rule: MatchRule
) -> DataFrame:
    """Apply ``_with_matches`` block by block. Only the matches are staged between blocks, keyed by text digest."""
    digest = sha2(text_bytes(), 256).alias("digest")
    span_aggs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )
    merged = None
    for items in blocks:
        matched = _with_matches(docs.select("text"), items, rule).filter(
            size("matches") > 0
        )
        matched = matched.select(digest, "matches").select("digest", inline("matches"))
        merged = stage(
            (matched if merged is None else matched.union(merged))
            .groupBy("digest", "item")
            .agg(*span_aggs)
        )
    matches_agg = collect_list(struct("item", "start", "end", "edits")).alias("matches")
    merged = stage(merged.groupBy("digest").agg(matches_agg))
    joined = lookup_join(
        docs.select("*", digest), merged, ["digest"], spread=spark_partition_id()
    )
    return joined.withColumn("matches", coalesce("matches", array()))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` to ``docs``, given a ``benchmark`` with ``item_id`` and ``text``.

    ``matches`` has one entry per matched item: its id as a string, the character span from its first to its last
    matching segment (accurate to within the edit distance), and the minimum edit distance of any segment. The blocks
    from ``split_benchmark`` are broadcast one at a time, and each requires one pass over the documents.

    Returns one row per input row. Null and empty texts on either side never match. Items are deduplicated, and texts
    that share an id (including a null id) are treated as a single item.
    """
    blocks = split_benchmark(benchmark, block_bytes)
    rows = docs.select(
        struct(*other_columns(docs, ["contaminated", "matches"])).alias("row"), "text"
    )
    rows = (
        _with_matches(rows, blocks[0], rule)
        if len(blocks) == 1
        else _with_blockwise_matches(rows, blocks, rule)
    )
    return rows.select(
        "row.*",
        (size("matches") > 0).alias("contaminated"),
        array_sort("matches").alias("matches"),
    )
