"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from presslens.session import session_settings
from presslens.sources import files
from presslens.sources.tables import save_table

SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are not read again after materialization, so they can be cleaned up.
_WHILE_COPYING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_scoped_folders: ContextVar[list[str]] = ContextVar("own_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    checkpoint_dir = (
        spark.conf.get(SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {SETTING} to a folder that all executors can reach")
    return _get_process_temp_dir().name


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="presslens-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    path = files.join(get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")
    _scoped_folders.get([]).append(path)
    return path


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the Parquet table
    also gives the optimizer measured size statistics for choosing broadcast joins.
    """
    with session_settings(frame.sparkSession, _WHILE_COPYING):
        return save_table(
            frame, new_scratch_path(frame.sparkSession, purpose), compression="zstd"
        )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the paths allocated by :func:`new_scratch_path` within this context.

    DataFrames are lazy and may depend on these paths, so save results before the context exits.
    """
    scratch_paths: list[str] = []
    token = _scoped_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
