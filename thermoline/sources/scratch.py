"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from thermoline.sources.files import TemporaryFolder

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope`, or else the application, exits."""
    return (
        _scoped_folder.get() or _application_folder(spark)
    ) / f"{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch folder for the block and delete it on exit, so long-running jobs do not accumulate files."""
    folder = TemporaryFolder(spark, scratch_path(spark, "scope"))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics, so that a later join broadcasts the result only if it is small enough.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.gettempdir()
    if root not in _application_folders:
        _application_folders[root] = TemporaryFolder(
            spark, f"{root.rstrip('/')}/thermoline-{uuid4().hex}"
        )
    return _application_folders[root]
