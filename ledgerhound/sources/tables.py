"""Readers for the input tables in a data folder. Each is ``NAME.parquet``, a single file or a folder of part files."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhound.schemas import TABLES, require_columns


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read the given columns of a table (all by default), cast to their declared types.

    Raises ``MissingColumnsError`` listing any columns that are missing.
    """
    column_types = TABLES[name]
    df = require_columns(
        spark.read.parquet(table_path(data_dir, name)), columns or column_types, name
    )
    casts = {
        column: df[column].cast(column_types[column])
        for column, dtype in df.dtypes
        if dtype != column_types[column]
    }
    return df.withColumns(casts) if casts else df


def fingerprint_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> int | None:
    """Hash the tables' file paths, sizes and modification times to detect changes without reading file contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([table_path(data_dir, name) for name in names])
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def read_answer_sheet(spark: SparkSession, data_dir: str, sheet_name: str) -> DataFrame:
    """Read an answer sheet of accounts to label, keeping any extra columns."""
    df = spark.read.parquet(table_path(data_dir, sheet_name))
    require_columns(df, TABLES["answer_sheet"], sheet_name)
    return df


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from precomputed values, such as a model's feature importances."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
