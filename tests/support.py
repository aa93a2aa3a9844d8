"""Test helpers for building small tables and comparing results."""

import csv
import json
import math
from contextlib import contextmanager
from fnmatch import fnmatch
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from ledgerhound.plain_sql import load_sql
from ledgerhound.schemas import MONEY, TABLES
from ledgerhound.sources import files

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
}
COLUMNS = {
    **TABLES,
    "answer_sheet": {"acct_nbr": "string", "y": "string", "remark": "string"},
}

# Disable broadcast joins and partition coalescing so that small inputs get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Enough trees to detect the synthetic fraud in the test data.
SMALL_BUDGET = 12


def write_rows(path, table, rows):
    """Write dicts to a Parquet file using an input table's schema. Missing columns are written as null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in COLUMNS[table].items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder, **tables):
    for name, rows in tables.items():
        write_rows(Path(folder) / f"{name}.parquet", name, rows)
    return str(folder)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_reported_accounts(data_dir):
    return {row["acct_nbr"] for row in read_table_rows(data_dir, "watchlist")} - {None}


def as_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def _values_match(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _values_match(left[name], right[name]) for name in left
        )
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-10)
    return left == right


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row.values()
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        round(value, 9) for value in row.values() if isinstance(value, float)
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows match, including column order but ignoring row order."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        diff = {
            name: (row[name], expected_row.get(name))
            for name in row
            if not _values_match(row[name], expected_row.get(name))
        }
        assert _values_match(row, expected_row), f"{diff} in {row}"


def assert_matches_sql(df, data_dir, query_name):
    assert_same_rows(as_dicts(df), run_sql(data_dir, load_sql(query_name)))


def read_csv_parts(folder):
    """Read the records from a folder's CSV part files in file name order."""
    records = []
    for part in sorted(Path(folder).glob("part-*.csv")):
        with part.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def read_json_parts(folder):
    return [
        json.loads(line)
        for part in Path(folder).rglob("part-*.json")
        for line in part.read_bytes().splitlines()
    ]


def pairwise_auc(examples):
    """Compute the AUC of (score, is_fraud, weight) triples by comparing every positive-negative pair."""
    positives = [(score, weight) for score, label, weight in examples if label]
    negatives = [(score, weight) for score, label, weight in examples if not label]
    concordant_weight = sum(
        w * v * ((s > t) + (s == t) / 2) for s, w in positives for t, v in negatives
    )
    return (
        concordant_weight / sum(w for _, w in positives) / sum(v for _, v in negatives)
    )


def snapshot_folder(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def count_scanned_rows(df):
    """Execute the DataFrame and return its scan's output row count. The plan must have one scan and no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    return df.filter(count_row.asNondeterministic()()), rows_read


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def fail_before_commit(table, commit_name):
    """Inject and expect a job failure after a commit's data is written but before its commit marker is."""
    return stop_before_writing(f"*/{table}/_commits/*.{commit_name}")


@contextmanager
def stop_before_writing(pattern):
    """Inject and expect a job failure when `files.write_text` is called with a path matching the glob pattern."""
    original_write_text = files.write_text

    def write_or_fail(spark, path, text):
        if fnmatch(path, pattern):
            raise OSError("stopped for the test")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "write_text", write_or_fail)
        yield
