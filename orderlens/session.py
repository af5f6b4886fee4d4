"""Session helpers: the shared work folder and lineage cuts.

Jobs that must cut a long lineage or keep an intermediate table write it under
the folder the cluster names in ``spark.checkpoint.dir``; nothing is written to
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderlens.storage import remove_made

WORK_DIR_CONF = "orderlens.work.dir"

# Bytes of a file, or of a shuffle, that one task takes in the jobs that publish tables.
PART_BYTES = 8 << 20
PART_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and intermediate tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.setCheckpointDir`` follow ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession) -> str:
    """Folder for written tables and exports of the bundled jobs.

    ``orderlens.work.dir`` wins when set; otherwise a sub-folder of the shared
    checkpoint folder is used.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/orderlens"


# Scratch folders of the job that runs in the current thread, if it collects them.
_JOB_SCRATCH: ContextVar[list[str] | None] = ContextVar("job_scratch", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the work folder for one intermediate table."""
    path = f"{work_dir(spark)}/scratch/{name}-{uuid.uuid4().hex[:12]}"
    made = _JOB_SCRATCH.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables made inside the block when it ends.

    Everything that reads them must be written by then. Blocks that run side by
    side in other threads keep their own tables.
    """
    made: list[str] = []
    token = _JOB_SCRATCH.set(made)
    try:
        yield
    finally:
        _JOB_SCRATCH.reset(token)
        remove_made(spark, made)


@contextmanager
def small_parts(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Read files and shuffled rows in parts that fit a task's memory inside the block.

    A shuffled row can be a few bytes long, and take twenty times as much in the
    table of a grouping. So adaptive execution puts at most ``PART_BYTES`` of them
    together, and there are more parts the more ``input_bytes`` the job reads.
    """
    fewest = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.files.maxPartitionBytes": str(PART_BYTES),
        PART_SIZE_CONF: str(PART_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(max(fewest, -(-input_bytes // PART_BYTES))),
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def prefer_small_parts(spark: SparkSession) -> None:
    """Let a task take at most ``PART_BYTES`` of a shuffle, unless the session chose a size.

    Results that are worked out later, when they are read, are then grouped in
    parts that fit a task's memory too, see :func:`small_parts`.
    """
    if spark.conf.get(PART_SIZE_CONF, None) is None:
        spark.conf.set(PART_SIZE_CONF, str(PART_BYTES))


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder.

    Reliable checkpoints survive the loss of an executor, unlike cached or
    locally checkpointed blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder's scratch area and read it back.

    A written table cuts the lineage like a checkpoint, survives executor
    loss, and is columnar, so later scans read only the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_result(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``make`` returns like :func:`stage_table`, and remove the intermediate tables that it made."""
    path = scratch_path(spark, name)
    with job_scratch(spark):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
