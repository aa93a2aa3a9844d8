"""Output sinks for jobs: named tables, CSV exports and reports inside one output folder."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.plans.lineage import new_temp_path
from ledgerhound.schemas import quoted
from ledgerhound.sources import files

# RFC 4180 with a header. Leading and trailing whitespace is preserved, and an empty string is an empty field.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Output:
    """A job's output folder, which defaults to a new temporary path inside the session's shared folder.

    Each result is stored under its own name. Writing the same name again overwrites only that result,
    so reruns are idempotent and the rest of the folder is untouched.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_temp_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @property
    def model_dir(self) -> str:
        """The folder where training saves the model bundle, and where later jobs with the same output look for it."""
        return self.path("model")

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        df.write.parquet(
            self._result_path(name), mode="overwrite", partitionBy=partition_by
        )
        return self._stored(name, df)

    def write_months(
        self, name: str, df: DataFrame, source_df: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite only the month partitions of a Parquet table that appear in ``df``, and read the table back.

        If ``df`` was filtered from ``source_df``, every source month is overwritten, even those with no rows in ``df``.
        """
        if source_df is not None and files.has_data(self.spark, self.path(name)):
            for (month,) in (
                source_df.select("data_month")
                .subtract(df.select("data_month"))
                .collect()
            ):
                self.write_table(
                    f"{name}/data_month={month}", df.drop("data_month").limit(0)
                )
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            "data_month"
        )
        writer.parquet(self._result_path(name), mode="overwrite")
        return self._stored(name, df)

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write CSV part files. If ``df`` is sorted, reading the files in name order preserves its row order."""
        df.write.partitionBy(*partition_by).csv(
            self._result_path(name), mode="overwrite", **CSV_FORMAT
        )

    def write_csv_months(self, name: str, df: DataFrame) -> None:
        """Write CSV part files partitioned by month, overwriting only the months that appear in ``df``."""
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            "data_month"
        )
        writer.csv(self._result_path(name), mode="overwrite", **CSV_FORMAT)

    def read_csv(self, name: str, schema: str) -> DataFrame:
        """Read back an export, failing on any record that does not match ``schema``."""
        return self.spark.read.csv(
            self.path(name), schema, multiLine=True, mode="FAILFAST", **CSV_FORMAT
        )

    def write_json_lines(self, name: str, df: DataFrame) -> None:
        df.write.json(self._result_path(name), mode="overwrite", ignoreNullFields=False)

    def write_report(self, name: str, report: Any) -> None:
        """Write a small summary as one JSON file, ``NAME.json``."""
        files.write_json(self.spark, self.path(f"{name}.json"), report)

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .selectExpr(*map(quoted, df.columns))
        )

    def _result_path(self, name: str) -> str:
        """Return a result's path, raising ``FileExistsError`` if it contains anything but previous job output."""
        path = self.path(name)
        for entry in files.list_names(self.spark, path):
            if not entry.startswith(("part-", "data_month=", "file=", "_", ".")):
                raise FileExistsError(
                    f"will not replace {path}: it holds {entry}, which no job wrote"
                )
        return path
