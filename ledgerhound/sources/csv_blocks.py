"""Parallel parsing of CSV files of any size into records, using a single grammar.

A quote opens a quoted field only at the start of the field; elsewhere it is a literal. Whether a line starts inside a
quoted field depends on all preceding lines, so each file split is scanned for both possible initial quote states and
staged in blocks. A window over the splits resolves the actual state, and only records that span blocks are reassembled.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import groupby, repeat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerhound.plans.execution import pickle_module_by_value
from ledgerhound.plans.lineage import stage
from ledgerhound.plans.skew import lookup_join
from ledgerhound.sources.csv_deliveries import ENCODINGS, decodes

pickle_module_by_value(__name__)

BLOCK_BYTES = 128 << 10
# A longer record, such as one caused by an unclosed quote, is reported as malformed instead of being reassembled.
MAX_RECORD_CHARS = 16 << 20

_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED}"|(?!"))[^,]*+'
_ENDS_INSIDE = re.compile(rf"(?:{_FIELD},)*+{_QUOTED}".encode())

# A block's parser state if its split starts outside or inside a quoted field. Record counts are relative to the split.
_QUOTE_START_STATES = {"if_outside": False, "if_inside": True}
_QUOTE_STATE_SCHEMA = "struct<starts_inside: boolean, ends_inside: boolean, started_before: long, started_so_far: long>"
_BLOCK_SCHEMA = f"file_id string, split long, part int, lines binary, fitting int, if_outside {_QUOTE_STATE_SCHEMA}, if_inside {_QUOTE_STATE_SCHEMA}"


def _split_block(
    block: bytes, is_first: bool, in_quotes: bool
) -> tuple[list[bytes], bool]:
    """Return a block's complete or partial records, and whether the block ends inside a quoted field."""
    fragments: list[list[bytes]] = [[]] if in_quotes else []
    for line in (block.removeprefix(BOM_UTF8) if is_first else block).split(b"\n"):
        if in_quotes:
            fragments[-1].append(line)
        elif line and line != b"\r":
            fragments.append([line])
        if b'"' in line:
            in_quotes = bool(_ENDS_INSIDE.fullmatch(b'"' + line if in_quotes else line))
    return [b"\n".join(lines) for lines in fragments], in_quotes


def _iter_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        splits = pc.run_end_encode(batch["split"])
        lines = batch["line"].to_numpy(zero_copy_only=False)
        start = 0
        for split, end in zip(
            splits.values.to_pylist(), splits.run_ends.to_pylist(), strict=True
        ):
            yield from zip(repeat(split), lines[start:end])
            start = end


def _group_lines_into_blocks(
    lines: Iterator[tuple[str, bytes]], block_bytes: int
) -> Iterator[bytes]:
    buffer, buffered_bytes = [], 0
    for _, line in lines:
        if buffered_bytes >= block_bytes:
            yield b"\n".join(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(line)
        buffered_bytes += len(line) + 1
    yield b"\n".join(buffer)


def _scan_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read files as blocks, each with a bitmask of valid encodings and a parser state per initial quote state."""
    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    block_bytes = BLOCK_BYTES

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, lines in groupby(_iter_lines(batches), key=lambda entry: entry[0]):
            offset, _, file_id = split.partition(" ")
            states = [(in_quotes, 0) for in_quotes in _QUOTE_START_STATES.values()]
            for block_idx, block in enumerate(
                _group_lines_into_blocks(lines, block_bytes)
            ):
                encoding_mask = sum(
                    decodes(block, name) << bit for bit, name in enumerate(ENCODINGS)
                )
                parsed = {
                    in_quotes: _split_block(
                        block, (offset, block_idx) == ("0", 0), in_quotes
                    )
                    for in_quotes in dict(states)
                }
                values = [file_id, int(offset), block_idx, block, encoding_mask]
                for state_idx, (in_quotes, records_started) in enumerate(states):
                    fragments, ends_in_quotes = parsed[in_quotes]
                    states[state_idx] = (
                        ends_in_quotes,
                        records_started + len(fragments) - in_quotes,
                    )
                    values.append(
                        (
                            in_quotes,
                            ends_in_quotes,
                            records_started,
                            states[state_idx][1],
                        )
                    )
                yield pa.record_batch(
                    [[value] for value in values], schema=arrow_schema
                )

    # In all three encodings, multibyte characters never contain a line feed, quote or comma byte.
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "concat_ws(' ', _metadata.file_block_start, _metadata.file_path) AS split",
        "binary(value) AS line",
    )
    return lines_df.mapInArrow(summarize_blocks, schema)


def _resolve_split_states(blocks_df: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state, valid encodings and counts of records started before and within it.

    A split either ends in a fixed quote state regardless of its initial state, preserves that state, or inverts it.
    """
    final_states = (
        max_by(state_col, "part").alias(state_col) for state_col in _QUOTE_START_STATES
    )
    splits_df = blocks_df.groupBy("file_id", "split").agg(
        bit_and("fitting").alias("fitting"), *final_states
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    end_if_outside, end_if_inside = (
        col(state_col)["ends_inside"] for state_col in _QUOTE_START_STATES
    )
    last_fixed_state = last(
        when(end_if_outside == end_if_inside, end_if_outside != col("flipped")), True
    ).over(file_window)
    return (
        splits_df.withColumn(
            "flipped",
            count_if(end_if_outside & ~end_if_inside).over(file_window) % 2 == 1,
        )
        .withColumn(
            "ends_inside", coalesce(last_fixed_state, lit(False)) != col("flipped")
        )
        .withColumn("begins_inside", lag("ends_inside", 1, False).over(file_window))
        .withColumn(
            "started", expr("if(begins_inside, if_inside, if_outside).started_so_far")
        )
        .withColumn(
            "in_earlier_splits", F.sum("started").over(file_window) - col("started")
        )
        .select(
            "file_id",
            "split",
            "fitting",
            "begins_inside",
            "in_earlier_splits",
            "started",
        )
    )


def read_blocks(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return file metadata (URI, ``encoding``, ``record_count``) and blocks with resolved quote states for ``path``."""
    blocks_df = stage(_scan_blocks(spark, path))
    splits_df = stage(_resolve_split_states(blocks_df))
    encodings = (
        when(expr(f"getbit(bit_and(fitting), {bit}) = 1"), name)
        for bit, name in enumerate(ENCODINGS)
    )
    files_df = splits_df.groupBy("file_id").agg(
        coalesce(*encodings).alias("encoding"),
        expr("greatest(sum(started) - 1, 0) AS record_count"),
    )
    blocks_df = lookup_join(
        blocks_df, splits_df, ["file_id", "split"], "inner", spread="part"
    )
    return files_df, blocks_df.withColumn(
        "state", expr("if(begins_inside, if_inside, if_outside)")
    ).select(
        "file_id",
        "split",
        "part",
        "lines",
        "state.starts_inside",
        "state.ends_inside",
        (col("in_earlier_splits") + col("state.started_before")).alias(
            "started_before"
        ),
    )


def _parse_fields(record: Column) -> Column:
    """Parse a record into unquoted fields, or return an empty array if it exceeds ``MAX_RECORD_CHARS``."""

    def unquote_field(field: Column) -> Column:
        content, suffix = (
            regexp_extract(field, r'(?s)^"((?:[^"]++|"")*+)"?(.*)', group)
            for group in (1, 2)
        )
        return when(
            field.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
        ).otherwise(field)

    text = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    raw_fields = regexp_extract_all(
        concat(lit(","), text), lit(rf",((?:{_QUOTED})?[^,]*+)")
    )
    fields = when(record.contains('"'), transform(raw_fields, unquote_field)).otherwise(
        F.split(text, ",")
    )
    return when(length(record) <= MAX_RECORD_CHARS, fields).otherwise(array())


def _split_block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split blocks into decoded record fragments, yielding one block at a time to limit memory use.

    A batch can hold hundreds of blocks, which take several times its size once decoded.
    """
    for batch in batches:
        metadata = batch.drop_columns("lines")
        for row_idx, block in enumerate(
            batch.select(["split", "part", "starts_inside", "encoding"]).to_pylist()
        ):
            is_first = block["split"] == block["part"] == 0
            fragments, _ = _split_block(
                batch["lines"][row_idx].as_py(), is_first, block["starts_inside"]
            )
            decoded = [
                fragment.decode(block["encoding"], "replace") for fragment in fragments
            ]
            yield metadata.slice(row_idx, 1).append_column(
                "pieces", pa.array([decoded], pa.list_(pa.string()))
            )


def _with_record_fragments(blocks_df: DataFrame) -> DataFrame:
    """Replace each block's ``lines`` with ``pieces``, an array of its decoded record fragments."""
    schema = StructType(
        [
            *blocks_df.drop("lines").schema,
            StructField("pieces", ArrayType(StringType())),
        ]
    )
    return blocks_df.mapInArrow(_split_block_batches, schema)


def parse_numbered_records(blocks_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Parse blocks into chunks of consecutive ``records`` (field arrays), each starting at record number ``first``.

    A file's header is record 0. Each chunk includes its file's columns from ``files_df``.
    """
    file_cols = files_df.columns
    blocks_df = lookup_join(
        blocks_df,
        files_df.where("encoding IS NOT NULL"),
        ["file_id"],
        "inner",
        spread="part",
    )

    complete_sql = "slice(pieces, 1 + int(starts_inside), greatest(size(pieces) - int(starts_inside) - int(ends_inside), 0))"
    complete_df = _with_record_fragments(blocks_df).select(
        *file_cols,
        col("started_before").alias("first"),
        transform(expr(complete_sql), _parse_fields).alias("records"),
    )

    record_window = Window.partitionBy("file_id", "first").orderBy("split", "part")
    starts_within_limit = (
        F.sum(length("text")).over(record_window) - length("text") <= MAX_RECORD_CHARS
    )
    sorted_fragments = sort_array(collect_list(struct("split", "part", "text")))["text"]
    reassembled_df = (
        _with_record_fragments(blocks_df.where("starts_inside OR ends_inside"))
        .selectExpr(
            "* EXCEPT (pieces)",
            "size(pieces) - 1 AS last_place",
            "posexplode(pieces) AS (place, text)",
        )
        .where("place = 0 AND starts_inside OR place = last_place AND ends_inside")
        .withColumn("first", expr("started_before + place - int(starts_inside)"))
        .withColumn("fits", starts_within_limit)
        .where("fits")
        .groupBy(*file_cols, "first")
        .agg(array(array_join(sorted_fragments, "\n")).alias("records"))
    )
    return complete_df.unionByName(
        reassembled_df.withColumn("records", transform("records", _parse_fields))
    )
