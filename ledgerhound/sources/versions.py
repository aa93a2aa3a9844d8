"""Versioned folders whose contents are replaced atomically.

Each version is written to a new subfolder and then committed with an empty marker file. Readers follow the latest
marker, so an interrupted write leaves the previous version current. Older versions are never deleted, to allow rollback.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ledgerhound.sources import files


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the latest committed version's path, or ``folder`` itself if it has none (e.g. if created manually)."""
    committed_versions = files.list_names(spark, f"{folder}/_released")
    return f"{folder}/{committed_versions[-1]}" if committed_versions else folder


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new path to write to, and commit it as the current version if the block exits without an error."""
    version = f"v{len(files.list_names(spark, f'{folder}/_released')) + 1:06d}-{uuid.uuid4().hex[:8]}"
    yield f"{folder}/{version}"
    files.write_text(spark, f"{folder}/_released/{version}", "")
