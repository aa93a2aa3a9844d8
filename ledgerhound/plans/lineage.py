"""Checkpoint and stage intermediate results so they survive executor failures."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerhound.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Checkpoint interval: at most this many iterations are recomputed after an executor failure.
STEPS_BETWEEN_CUTS = 5

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerhound-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a reliable checkpoint and return the checkpointed DataFrame."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def zip_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two DataFrames by row position, without a shuffle.

    Their partitions must align row for row, as with a materialized DataFrame and a row-wise transformation of it.
    The zip runs on the JVM, since ``DataFrame.rdd`` would serialize every row through Python.
    """
    spark = left.sparkSession
    zipped_rdd = left._jdf.javaRDD().zip(right._jdf.javaRDD())
    encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        left._jdf.encoder(), right._jdf.encoder()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(zipped_rdd.rdd(), encoder).toDF(), spark
    ).select("_1.*", "_2.*")


class LoopCache:
    """Cache for the latest state of a DataFrame that is updated iteratively and read several times per iteration.

    Each state must have the rows of the materialized ``base_df``, in the same order, plus additional columns.
    Only the additional columns are checkpointed.
    """

    def __init__(self, base_df: DataFrame):
        self._fixed = base_df
        self._held: DataFrame | None = None
        self._steps = 0

    def advance(self, frame: DataFrame) -> DataFrame:
        """Eagerly cache ``frame`` and unpersist the previous state."""
        self._steps += 1
        if self._steps % STEPS_BETWEEN_CUTS == 0:
            frame = zip_columns(
                self._fixed, materialize(frame.drop(*self._fixed.columns))
            )
        # Identical plans share a cache entry, so tag the plan to stop one loop from unpersisting another's state.
        cached_df = frame.withColumn("_loop", lit(id(self))).persist()
        cached_df.write.format("noop").mode("append").save()
        self.close()
        self._held = cached_df
        return cached_df.drop("_loop")

    def close(self) -> None:
        if self._held is not None:
            self._held.unpersist()
            self._held = None


def stage(frame: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to Parquet in the shared directory and read it back, optionally in another session.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics. This
    matters in iterative jobs: a checkpoint inherits its plan's size estimate, which every join multiplies.
    """
    path = new_temp_path(frame.sparkSession, "staged")
    frame.write.parquet(path)
    _staged_in_scope.get([]).append(path)
    return (session or frame.sparkSession).read.schema(frame.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables ``stage`` created in the block, so they do not accumulate in loops and streams."""
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
