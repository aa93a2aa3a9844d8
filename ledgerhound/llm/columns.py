"""Helpers for adding columns to arbitrary DataFrames without name collisions."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerhound.schemas import quoted


def other_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the quoted column names of ``df``, excluding ``names``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    while base_name in existing:
        base_name += "_"
    return base_name


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def with_text_fields(
    df: DataFrame,
    batch_fn: Callable[[Iterator[bytes]], Iterable[tuple]],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` using ``batch_fn``, which yields one tuple per text in an Arrow batch.

    Only the text column is sent to Python, and downstream filters on the new columns do not re-evaluate the UDF.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @arrow_udf(struct_type)
    def describe_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(batch_fn(text.as_py() for text in texts)), arrow_type)

    new_columns = inline(array(describe_batch.asNondeterministic()(text_bytes(column))))
    return df.select(*other_columns(df, struct_type.names), new_columns)
