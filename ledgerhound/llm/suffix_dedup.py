"""Exact substring deduplication with suffix arrays: remove text that already occurs in an earlier document.

Comparing all pairs of shards would be quadratic in the corpus size. Instead, text is partitioned by content, so that
equal windows (substrings of the minimum match length) get the same partition key, stored in the ``home`` column:

1. Documents are partitioned into *blocks*. A window's *anchor* (minimizer) is the minimum hash of its half-length
   substrings, so equal windows have equal anchors, as do most adjacent windows.
2. Each anchor's document frequency is computed over the corpus. An anchor found in only one document cannot be part
   of a duplicate. A shared anchor takes its partition key from one of its documents, which keeps a copied passage
   contiguous. Common anchors get their own key, and hot anchors are partitioned by window, so that large groups of
   duplicates do not cause skew.
3. The passages for each key are packed into shards. A shard's suffix and LCP arrays give the first document that
   contains each window. Shards with the same key are merged by binary search.
4. Duplicate spans are shuffled back to their source blocks and removed.

Hashes are used only for partitioning. Window equality is always checked on the actual bytes.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhound.llm.arrays import (
    expand_ranges,
    find_sorted,
    merge_spans,
    pack_binary,
    run_starts,
    unpack_binary,
)
from ledgerhound.llm.columns import other_columns, text_bytes
from ledgerhound.llm.suffix_array import (
    MAX_SHARD_BYTES,
    SortedWindows,
    byte_words,
    lcp_array,
    suffix_array,
    windows_at,
)
from ledgerhound.plans.execution import get_shuffle_partitions

WINDOW_BYTES = 50
BLOCK_BYTES, ROW_OVERHEAD_BYTES = 8 << 20, 200
SHARD_BYTES = 128 << 10
# A block is hashed in chunks of this many windows. This caps the passage length, and each chunk has one partition key.
CHUNK_SIZE = 32 << 10
# Cap the task count at this multiple of the session's shuffle partitions. Beyond it, tasks process blocks in sequence.
TASKS_PER_PARTITION = 4

_HOME_BY_ANCHOR, _HOME_BY_WINDOW = -1, -2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ANCHORS_SCHEMA = "bucket int, block int, tags binary, lots binary, holders binary"
_ASSIGNMENTS_SCHEMA = "block int, bucket int, tags binary, homes binary"
_PASSAGES_SCHEMA = (
    "home long, block long, start long, end long, doc_id long, passage binary"
)
_REPEATS_SCHEMA = "block int, starts binary, ends binary"
_RESULT_SCHEMA = "text string, kept_bytes binary, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>"


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> 32
    return values


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor hash of every window in ``data``."""
    ngram_length = window // 16 * 8 or (window + 1) // 2
    words = byte_words(data)
    hashes = np.zeros(len(data) - ngram_length + 1, np.uint64)
    for offset in range(0, ngram_length, 8):
        part = words[offset : offset + len(hashes)]
        hashes = _mix_hash_bits(
            hashes
            ^ (part if ngram_length >= 8 else part & np.uint64(256**ngram_length - 1))
        )
    covered = 1
    ngrams_per_window = window - ngram_length + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


class _Block:
    """A block's concatenated texts, sorted deterministically so that offsets are stable across passes and retries."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("raw", "ascending")])
        self.number = rows["block"][0].as_py()
        self.data, self.bounds = unpack_binary(self.rows["raw"], np.uint8)
        # Rows with a null ID sort last and are excluded from deduplication.
        self.doc_ids = self.rows["doc_id"].drop_null().to_numpy()

    def anchor_runs(self, window: int, num_buckets: int) -> tuple[np.ndarray, ...]:
        """Return the start, stop, row index and anchor key (bucket and tag) of each run of same-anchor windows."""
        data = self.data[: self.bounds[len(self.doc_ids)]]
        num_windows = len(data) - window + 1
        if num_windows <= 0:
            return tuple(np.empty((4, 0), np.int64))
        is_boundary = np.zeros(len(self.data) + 2, bool)
        is_boundary[self.bounds] = is_boundary[
            np.maximum(self.bounds - window + 1, 0)
        ] = True
        starts, anchors = [], []
        for offset in range(0, num_windows, CHUNK_SIZE):
            chunk_anchors = _compute_anchors(
                data[offset : offset + CHUNK_SIZE + window - 1], window
            )
            indices = np.flatnonzero(
                run_starts(chunk_anchors)
                | is_boundary[offset : offset + len(chunk_anchors)]
            )
            starts.append(offset + indices)
            anchors.append(_mix_hash_bits(chunk_anchors[indices]))
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        stops = np.append(starts[1:], num_windows)
        rows = np.searchsorted(self.bounds, starts, "right") - 1
        keys = ((anchors >> 32) % num_buckets << 32 | anchors & 0xFFFFFFFF).view(
            np.int64
        )
        within_doc = starts + window <= self.bounds[rows + 1]
        return starts[within_doc], stops[within_doc], rows[within_doc], keys[within_doc]


@dataclass(frozen=True)
class _RepeatFinder:
    """Per-task logic for each stage of duplicate span detection."""

    window: int
    blocks: int
    shard_bytes: int
    common_holders: int
    hot_holders: int

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct anchors by bucket, with document counts and hash-based chunk priorities."""
        block = _Block(rows)
        starts, _, row_indices, keys = block.anchor_runs(self.window, self.blocks)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        group_starts = np.flatnonzero(run_starts(keys))
        doc_counts = np.add.reduceat(
            run_starts(keys, row_indices[order]), group_starts, dtype=np.int32
        )
        chunk_ids = (
            starts[order[group_starts]] // CHUNK_SIZE + (block.number << 20)
        ).view(np.uint64)
        buckets, bounds = np.unique(keys[group_starts] >> 32, return_index=True)
        bounds = np.append(bounds, len(group_starts))
        return pa.table(
            {
                "bucket": buckets.astype(np.int32),
                "block": np.full(len(buckets), block.number, np.int32),
                "tags": pack_binary(keys[group_starts].astype(np.uint32), bounds),
                "lots": pack_binary(
                    _mix_hash_bits(_mix_hash_bits(chunk_ids)).astype(np.uint8), bounds
                ),
                "holders": pack_binary(doc_counts, bounds),
            }
        )

    def choose_homes(self, anchors: pa.Table) -> pa.Table:
        """Assign partition keys to each block's shared anchors in this bucket, picking the minimum priority value."""
        tags, bounds = unpack_binary(anchors["tags"], np.uint32)
        block_ids = np.repeat(anchors["block"].to_numpy(), np.diff(bounds))
        candidate_keys = (
            unpack_binary(anchors["lots"], np.uint8)[0].astype(np.int64) << 32
            | block_ids
        )
        order = np.argsort(tags)
        group_starts = np.flatnonzero(run_starts(tags[order]))
        doc_counts = np.add.reduceat(
            unpack_binary(anchors["holders"], np.int32)[0][order],
            group_starts,
            dtype=np.int64,
        )
        partition_keys = np.minimum.reduceat(candidate_keys[order], group_starts)
        partition_keys[doc_counts > self.common_holders] = _HOME_BY_ANCHOR
        partition_keys[doc_counts > self.hot_holders] = _HOME_BY_WINDOW

        anchor_ids = np.empty(len(tags), np.int64)
        anchor_ids[order] = np.repeat(
            np.arange(len(group_starts)), np.diff(group_starts, append=len(tags))
        )
        shared = np.flatnonzero((doc_counts > 1)[anchor_ids])
        bounds = np.searchsorted(shared, bounds)
        assignments = {
            "tags": pack_binary(tags[shared], bounds),
            "homes": pack_binary(partition_keys[anchor_ids[shared]], bounds),
        }
        return pa.table(
            {"block": anchors["block"], "bucket": anchors["bucket"], **assignments}
        ).filter(np.diff(bounds) > 0)

    def _shared_passages(
        self, block: _Block, assignments: pa.Table
    ) -> Iterator[tuple[int, int, int, int, bool]]:
        """Return (partition key, start, end, document ID, split-by-window flag) for each run of same-key windows."""
        assignments = assignments.sort_by("bucket")
        tags, bounds = unpack_binary(assignments["tags"], np.uint32)
        shared_keys = (
            np.repeat(
                assignments["bucket"].to_numpy().astype(np.int64), np.diff(bounds)
            )
            << 32
            | tags
        )
        runs = block.anchor_runs(self.window, self.blocks)
        indices, is_shared = find_sorted(shared_keys, runs[-1])
        starts, stops, rows, anchor_keys = (values[is_shared] for values in runs)
        assigned = unpack_binary(assignments["homes"], np.int64)[0][indices[is_shared]]
        partition_keys = np.where(assigned < 0, ~anchor_keys, assigned)

        is_start = run_starts(partition_keys, rows, starts // CHUNK_SIZE)
        is_start[1:] |= starts[1:] != stops[:-1]
        ends = stops[np.roll(is_start, -1)] + self.window - 1
        columns = (
            partition_keys[is_start],
            starts[is_start],
            ends,
            block.doc_ids[rows[is_start]],
            assigned[is_start] == _HOME_BY_WINDOW,
        )
        return zip(*(values.tolist() for values in columns), strict=True)

    def send_passages(self, rows: pa.Table, assignments: pa.Table) -> pa.Table:
        """Emit a block's passages with partition keys. Among equal passages, only the first document's include bytes."""
        block = _Block(rows)
        text = block.data.tobytes()
        first_docs: dict[bytes, int] = {}
        records, duplicate_spans = [], []

        def mark_if_duplicate(start: int, end: int, doc_id: int) -> bool:
            if first_docs.setdefault(text[start:end], doc_id) == doc_id:
                return False
            if duplicate_spans and start < duplicate_spans[-1][1]:
                start = duplicate_spans.pop()[0]
            duplicate_spans.append((start, end))
            return True

        for partition_key, start, end, doc_id, split_by_window in self._shared_passages(
            block, assignments
        ):
            if mark_if_duplicate(start, end, doc_id):
                continue
            if not split_by_window:
                records.append(
                    (partition_key, block.number, start, end, doc_id, text[start:end])
                )
                continue
            for left, right in zip(
                range(start, end), range(start + self.window, end + 1)
            ):
                if not mark_if_duplicate(left, right, doc_id):
                    window = text[left:right]
                    records.append(
                        (
                            partition_key ^ zlib.crc32(window),
                            block.number,
                            left,
                            right,
                            doc_id,
                            window,
                        )
                    )
        records += (
            (block.number, block.number, start, end, None, None)
            for start, end in duplicate_spans
        )
        fields = dict.fromkeys(
            ("home", "block", "start", "end", "doc_id"), pa.int64()
        ) | {"passage": pa.binary()}
        return pa.Table.from_struct_array(pa.array(records, pa.struct(fields)))

    def _first_document_runs(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        partition_keys: np.ndarray,
        doc_ids: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield each shard's runs of windows with the same first document, as rows of passage, start, end and document.

        Passages are sorted by partition key and document, so a shard only needs to be merged with the earlier shards
        of its first partition key.
        """
        shard_bounds = np.append(
            np.flatnonzero(run_starts(bounds[:-1] // self.shard_bytes)),
            len(partition_keys),
        )
        windows_by_key: dict[int, SortedWindows] = {}
        for low, high in pairwise(shard_bounds):
            shard = data[bounds[low] : bounds[high]]
            passage_bounds = bounds[low : high + 1] - bounds[low]
            passage_at = np.repeat(np.arange(low, high), np.diff(passage_bounds))
            starts = expand_ranges(
                passage_bounds[:-1], np.diff(passage_bounds) - self.window + 1
            )
            is_window_start = np.zeros(len(shard), bool)
            is_window_start[starts] = True

            order = suffix_array(shard)
            group_ids = np.cumsum(lcp_array(shard, order, self.window) < self.window)
            slots = np.flatnonzero(is_window_start[order])
            order = order[slots]
            group_starts = np.flatnonzero(run_starts(group_ids[slots]))
            first_docs = np.minimum.reduceat(doc_ids[passage_at[order]], group_starts)

            distinct_starts = order[group_starts]
            window_keys = partition_keys[passage_at[distinct_starts]]
            carryover_keys = {partition_keys[high - 1]} & set(
                partition_keys[high : high + 1]
            )
            for key in carryover_keys | set(windows_by_key):
                indices = np.flatnonzero(window_keys == key)
                windows = SortedWindows(
                    windows_at(shard, distinct_starts[indices], self.window),
                    first_docs[indices],
                )
                if key in windows_by_key:
                    first_docs[indices] = windows_by_key[key].merge(windows)
                else:
                    windows_by_key[key] = windows
            windows_by_key = {key: windows_by_key[key] for key in carryover_keys}

            first_doc_at = np.empty(len(shard), np.int64)
            first_doc_at[order] = np.repeat(
                first_docs, np.diff(group_starts, append=len(order))
            )
            is_start = run_starts(passage_at[starts], first_doc_at[starts])
            first_pos = starts[is_start]
            last_pos = starts[np.roll(is_start, -1)]
            offsets = passage_bounds[passage_at[first_pos] - low]
            yield np.stack(
                [
                    passage_at[first_pos],
                    first_pos - offsets,
                    last_pos + self.window - offsets,
                    first_doc_at[first_pos],
                ]
            )

    def _repeats(self, passages: pa.Table) -> np.ndarray:
        """Return the spans whose windows first occur in an earlier document, as rows of block, start and end."""
        encoded = passages["passage"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        doc_ids = passages["doc_id"].to_numpy()
        partition_keys = passages["home"].to_numpy()
        order = np.lexsort((doc_ids, partition_keys))
        unique_rows = order[np.sort(np.unique(codes[order], return_index=True)[1])]
        data, bounds = unpack_binary(
            pa.chunked_array([encoded.dictionary.take(codes[unique_rows])]), np.uint8
        )
        shard_runs = self._first_document_runs(
            data, bounds, partition_keys[unique_rows], doc_ids[unique_rows]
        )
        run_passages, starts, ends, first_docs = np.hstack(list(shard_runs))

        inverse_indices = np.argsort(codes[unique_rows])[codes]
        run_bounds = np.searchsorted(run_passages, np.arange(len(unique_rows) + 1))
        run_counts = np.diff(run_bounds)[inverse_indices]
        rows = np.repeat(np.arange(len(codes)), run_counts)
        runs = expand_ranges(run_bounds[inverse_indices], run_counts)
        is_duplicate = first_docs[runs] < doc_ids[rows]
        rows = rows[is_duplicate]
        runs = runs[is_duplicate]
        offsets = passages["start"].to_numpy()[rows]
        return np.stack(
            [
                passages["block"].to_numpy()[rows],
                offsets + starts[runs],
                offsets + ends[runs],
            ]
        )

    def find_repeats(self, passages: pa.Table) -> pa.Table:
        """Return the duplicate spans in one bin of passages, grouped by source block."""
        known_duplicates = passages.filter(passages["passage"].is_null())
        candidates = passages.drop_null()
        spans = np.stack(
            [known_duplicates[name].to_numpy() for name in ("block", "start", "end")]
        )
        if len(candidates):
            spans = np.hstack([spans, self._repeats(candidates)])
        block_ids, starts, ends = spans[:, np.lexsort((spans[1], spans[0]))]
        block_ids, bounds = np.unique(block_ids, return_index=True)
        bounds = np.append(bounds, len(starts))
        return pa.table(
            {
                "block": block_ids.astype(np.int32),
                "starts": pack_binary(starts, bounds),
                "ends": pack_binary(ends, bounds),
            }
        )


def _remove_block_spans(
    rows: pa.Table, duplicate_spans: pa.Table, schema: pa.Schema
) -> pa.Table:
    """Remove the duplicate spans from a block's rows."""
    block = _Block(rows)
    starts = unpack_binary(duplicate_spans["starts"], np.int64)[0]
    ends = unpack_binary(duplicate_spans["ends"], np.int64)[0]
    # Shift each span by its row index so that spans from adjacent documents are not merged.
    row_indices = np.searchsorted(block.bounds, starts, "right") - 1
    starts, ends = merge_spans(starts + row_indices, ends + row_indices)
    row_offsets = block.bounds + np.arange(len(block.bounds))
    span_bounds = np.searchsorted(starts, row_offsets)
    spans = (
        np.stack([starts, ends]) - np.repeat(row_offsets[:-1], np.diff(span_bounds))
    ).T.tolist()

    results = []
    for raw, has_text, (low, high) in zip(
        block.rows["raw"], block.rows["has_text"], pairwise(span_bounds)
    ):
        raw, removed = raw.as_py(), list(map(tuple, spans[low:high]))
        kept_bytes = b"".join(
            raw[left[1] : right[0]]
            for left, right in pairwise([(0, 0), *removed, (None, None)])
        )
        text = kept_bytes.decode("utf-8", "ignore") if has_text.as_py() else None
        results.append(
            (text, kept_bytes, len(raw), len(raw) - len(kept_bytes), removed)
        )
    columns = [block.rows["rest"], *zip(*results, strict=True)]
    return pa.Table.from_pydict(dict(zip(schema.names, columns, strict=True)), schema)


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    *,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    common_anchor_threshold: int = 256,
    hot_anchor_threshold: int = 20_000,
) -> DataFrame:
    """Remove from ``text`` every ``window``-byte substring that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal half-open spans of the original UTF-8 bytes) and
    ``kept_bytes``. The new ``text`` is decoded from ``kept_bytes``, dropping any partial UTF-8 characters.
    Matches are computed on the original input and never cross document boundaries. The keyword-only arguments tune
    performance and do not affect the result.

    The output has one row per input row. Null texts stay null, and texts shorter than ``window`` are unchanged. Rows
    with the same ID are not deduplicated against each other, and rows with a null ID are excluded from matching.
    """
    if window < 1 or shard_bytes + CHUNK_SIZE + window > MAX_SHARD_BYTES:
        raise ValueError(
            f"window must be positive, and with shard_bytes at most {MAX_SHARD_BYTES - CHUNK_SIZE}"
        )
    total_bytes = (
        docs.select(F.sum(length(text_bytes()) + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        total_bytes // block_bytes + 1, min(parallelism, total_bytes // shard_bytes)
    )
    num_tasks = min(
        num_blocks, TASKS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    )
    finder = _RepeatFinder(
        window, num_blocks, shard_bytes, common_anchor_threshold, hot_anchor_threshold
    )

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(num_tasks, id_col).groupBy(id_col)

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    rows = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int").alias("block"),
        col("doc_id").cast("long"),
        text_bytes().alias("raw"),
        col("text").isNotNull().alias("has_text"),
        struct(*other_columns(docs, result_schema.names)).alias("rest"),
    )
    result_schema = StructType([rows.schema["rest"], *result_schema])
    arrow_schema = to_arrow_schema(result_schema)

    # All three passes over the blocks reuse a single shuffle of the documents.
    anchors = repartition_and_group(rows, "block").applyInArrow(
        lambda block: finder.count_anchors(block), _ANCHORS_SCHEMA
    )
    assignments = repartition_and_group(anchors, "bucket").applyInArrow(
        lambda bucket: finder.choose_homes(bucket), _ASSIGNMENTS_SCHEMA
    )
    passages = (
        repartition_and_group(rows, "block")
        .cogroup(repartition_and_group(assignments, "block"))
        .applyInArrow(
            lambda block, block_assignments: finder.send_passages(
                block, block_assignments
            ),
            _PASSAGES_SCHEMA,
        )
        .withColumn("bin", pmod(F.hash("home"), lit(num_blocks)))
    )
    duplicate_spans = repartition_and_group(passages, "bin").applyInArrow(
        lambda group: finder.find_repeats(group), _REPEATS_SCHEMA
    )
    return (
        repartition_and_group(rows, "block")
        .cogroup(repartition_and_group(duplicate_spans, "block"))
        .applyInArrow(
            lambda block, spans: _remove_block_spans(block, spans, arrow_schema),
            result_schema,
        )
        .select("rest.*", *result_schema.names[1:])
    )
