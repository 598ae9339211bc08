"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a reused or iterated DataFrame as Parquet truncates its lineage, survives executor loss,
and gives the planner a measured size, so that it broadcasts only tables that really are small.

All tables are stored in a directory that this process creates under ``spark.checkpoint.dir`` and
deletes on exit. DataFrames returned by operators may read from it, so write them out before then.
The setting is optional only with a local master, whose tasks all run in one process.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tightknit.session import temporary_settings
from tightknit.sources.files import resolve_hadoop_path, write_table

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_open_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in the shared scratch directory."""
    parent = _open_scope.get() or _process_folder(spark, _checkpoint_root(spark))
    return f"{parent}/{uuid4().hex}"


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files after each write in this context, as a stored table never needs them."""
    return temporary_settings(spark, _SHUFFLE_CLEANUP_CONF)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` eagerly and return a DataFrame that reads the stored result."""
    return Checkpoint(rows).rows


class Checkpoint:
    """The state of one iteration, stored until the next replaces it. ``rows`` reads it back."""

    def __init__(self, rows: DataFrame):
        self._store(rows, scratch_path(rows.sparkSession))

    def advance(self, step: Callable[[DataFrame], DataFrame]) -> None:
        """Update to ``step(rows)``, deleting the old data and the step's intermediate tables."""
        spark = self.rows.sparkSession
        old_path = self._path
        new_path = scratch_path(spark)
        with scratch_scope(spark):
            self._store(step(self.rows), new_path)
        _remove(spark, old_path)

    def replace(self, rows: DataFrame) -> "Checkpoint":
        """Checkpoint ``rows``, which may depend on this checkpoint, and then release this one."""
        new_checkpoint = Checkpoint(rows)
        self.release()
        return new_checkpoint

    def release(self) -> None:
        """Delete the checkpoint's files. Its rows cannot be read afterwards."""
        _remove(self.rows.sparkSession, self._path)

    def _store(self, rows: DataFrame, new_path: str) -> None:
        with shuffle_cleanup(rows.sparkSession):
            self.rows, self._path = write_table(rows, new_path, marked=False), new_path


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    num_iterations: int,
    checkpoint_interval: int = 5,
) -> DataFrame:
    """Repeatedly apply a ``step`` that reads its state only once, checkpointing periodically.

    The steps between checkpoints form one plan, in which they reuse the shuffle of any fixed input.
    """
    checkpoint = None
    for iteration in range(1, num_iterations + 1):
        state = step(state)
        if iteration % checkpoint_interval == 0 or iteration == num_iterations:
            checkpoint = checkpoint.replace(state) if checkpoint else Checkpoint(state)
            state = checkpoint.rows
    return state


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit. Long-running jobs need this cleanup."""
    scope_dir = scratch_path(spark)
    token = _open_scope.set(scope_dir)
    try:
        yield
    finally:
        _open_scope.reset(token)
        _remove(spark, scope_dir)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@cache
def _process_folder(spark: SparkSession, root: str) -> str:
    process_dir = f"{root.rstrip('/')}/tightknit-{uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, process_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return process_dir


def _remove(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
