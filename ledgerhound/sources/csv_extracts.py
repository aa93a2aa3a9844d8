"""Readers for large CSV extracts on a file system, in UTF-8, Big5 or CP950. Zero-byte files are skipped."""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_replace,
    row_number,
    size,
    transform,
    when,
)

from ledgerhound.functions.fields import parse_field
from ledgerhound.plans.lineage import stage
from ledgerhound.schemas import MissingColumnsError
from ledgerhound.sources.csv_blocks import parse_numbered_records, read_blocks
from ledgerhound.sources.csv_deliveries import ENCODINGS, with_status

# 1-based record number across all files, ordered by file name and then by position within the file.
FILE_ORDER = "_file_order"


def _read_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return one metadata row per file under ``path``, and chunks of non-header ``records`` with that metadata."""
    files_df, blocks_df = read_blocks(spark, path)
    first_chunks_df = parse_numbered_records(
        blocks_df.filter("started_before - int(starts_inside) = 0"), files_df
    )
    header_names = transform(
        col("records")[0], lambda name: regexp_replace(name, r"(?U)\A\s+|\s+\z", "")
    )
    headers_df = first_chunks_df.filter("first = 0 AND size(records) > 0").select(
        "file_id", header_names.alias("header")
    )
    file_order_window = Window.orderBy("file_id")
    metadata_df = stage(
        files_df.join(headers_df, "file_id", "left").select(
            *files_df.columns,
            expr("if(encoding IS NOT NULL, coalesce(header, array()), NULL) AS header"),
            row_number().over(file_order_window).alias("file_no"),
            (F.sum("record_count").over(file_order_window) - col("record_count")).alias(
                "in_earlier_files"
            ),
        )
    )
    return metadata_df, parse_numbered_records(blocks_df, metadata_df).selectExpr(
        *metadata_df.columns,
        "greatest(first - 1, 0) AS records_before",
        "if(first = 0, slice(records, 2, size(records)), records) AS records",
    )


def read_extract_chunks(
    spark: SparkSession, path: str, file_kind: str
) -> tuple[DataFrame, DataFrame]:
    """Return the metadata (``file_id``, ``file_no``, ``encoding``) and record chunks of the files under ``path``.

    The chunks match those of delivered files, so ``csv_deliveries`` can audit, cast and quarantine their records.
    """
    metadata_df, records_df = _read_files(spark, path)
    eof_df = metadata_df.selectExpr(
        "*", "record_count AS records_before", "array() AS records", "true AS is_last"
    )
    chunks_df = records_df.withColumn("is_last", lit(False)).unionByName(eof_df)
    chunks_df = chunks_df.withColumns(
        {
            "file_kind": lit(file_kind),
            "records_so_far": expr("records_before + size(records)"),
        }
    )
    return metadata_df.select("file_id", "file_no", "encoding"), with_status(chunks_df)


def _resolve_column_positions(
    header: list[str], column_types: dict[str, str]
) -> dict[str, int]:
    """Map column names to header positions. Declared columns match case-insensitively; others keep their names."""
    positions = {}
    for position, header_name in enumerate(header):
        # An unnamed index column holds the account numbers.
        name = (
            "acct_nbr"
            if position == 0 and not header_name and "ACCT_NBR" not in header
            else header_name
        )
        positions.setdefault(
            name.lower() if name.lower() in column_types else name, position
        )
    return {name: position for name, position in positions.items() if name}


def read_extract(
    spark: SparkSession,
    path: str,
    column_types: dict[str, str],
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file or folder strictly, matching columns case-insensitively by trimmed header name.

    Returns the declared columns cast to their types, any other columns as strings, and ``FILE_ORDER``. Declared
    columns must be present unless they are ``optional``. A record with too many or too few fields fails the read.
    """
    metadata_df, records_df = _read_files(spark, path)
    layouts = []
    for header, file_uri in (
        metadata_df.groupBy("header")
        .agg(F.min("file_id").alias("file"))
        .orderBy("file")
        .collect()
    ):
        if header is None:
            raise ValueError(
                f"{unquote(file_uri)} is in none of these encodings: {', '.join(ENCODINGS)}"
            )
        layouts.append(
            (header, positions := _resolve_column_positions(header, column_types))
        )
        if header and (missing := set(column_types) - set(optional) - set(positions)):
            raise MissingColumnsError(
                unquote(file_uri), (name.upper() for name in missing)
            )
    column_names = list(
        {name: None for _, positions in layouts for name in positions} or column_types
    )

    positions_by_header = lit(None).cast("array<int>")
    for header, positions in layouts:
        layout_positions = lit([positions.get(name, -1) for name in column_names])
        positions_by_header = when(
            col("header") == lit(header), layout_positions
        ).otherwise(positions_by_header)

    def parse_column(index: int, name: str) -> Column:
        field = col(f"_{index}")
        return (
            parse_field(field, name, column_types[name])
            if name in column_types
            else field
        ).alias(name)

    error_message_sql = "printf('MALFORMED record %d of %s: wrong number of fields', records_before + place + 1, file_id)"
    return (
        records_df.withColumns({"places": positions_by_header, "width": size("header")})
        .selectExpr("* EXCEPT (records)", "posexplode(records) AS (place, fields)")
        .withColumn(
            "fields",
            expr(f"if(size(fields) = width, fields, raise_error({error_message_sql}))"),
        )
        .selectExpr(
            *(
                f"get(fields, places[{index}]) AS _{index}"
                for index in range(len(column_names))
            ),
            f"in_earlier_files + records_before + place + 1 AS {FILE_ORDER}",
        )
        .select(
            *(parse_column(index, name) for index, name in enumerate(column_names)),
            FILE_ORDER,
        )
    )
