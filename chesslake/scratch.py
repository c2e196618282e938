"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chesslake.sources.folders import passing_folder

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="chesslake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> str:
    return _workspace.get() or shared_folder(spark)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, under the current :func:`workspace` if any."""
    return f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Store intermediate results in a temporary directory that is deleted on exit.

    DataFrames built inside the block must be written or collected before it exits.
    """
    with passing_folder(spark, _get_scratch_root(spark), "workspace") as workspace_dir:
        token = _workspace.set(workspace_dir)
        try:
            yield
        finally:
            _workspace.reset(token)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to Parquet in shared storage and read them back, truncating the lineage.

    Unlike a checkpoint, a table gives the planner accurate size statistics. It is therefore
    broadcast only if it fits within ``spark.sql.autoBroadcastJoinThreshold``; otherwise the join
    shuffles and adaptive query execution splits skewed partitions. Outside a :func:`workspace`,
    the table is not cleaned up.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
