"""Files and published table versions on the shared storage.

A published version is a folder of written tables. Its producer marks it
complete, with an empty ``_PUBLISHED`` file, after everything else is written;
readers take the newest complete version. So nobody meets a half-written one,
also on object stores, where folders can't be renamed in one step.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

MARKER = "_PUBLISHED"

# Versions published by this process, oldest first, by group.
_PUBLISHED: dict[str, list[str]] = {}


def file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of the files and folders in ``folder``; none when it is absent."""
    p, fs = file_system(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def put_marker(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``."""
    p, fs = file_system(spark, path)
    fs.create(p, True).close()


def remove_made(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders that the calling code created in this process."""
    for path in paths:
        p, fs = file_system(spark, path)
        fs.delete(p, True)


def latest_version(spark: SparkSession, group: str) -> str | None:
    """Folder of the newest complete version under ``group``, if there is one."""
    for name in reversed(names_in(spark, group)):
        if exists(spark, f"{group}/{name}/{MARKER}"):
            return f"{group}/{name}"
    return None


def publish_version(spark: SparkSession, group: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new version folder under ``group``, publish it and return it.

    Of the versions that this process published itself, the newest two are
    kept (a reader may still be on the one before) and older ones are removed.
    """
    folder = f"{group}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write(folder)
    put_marker(spark, f"{folder}/{MARKER}")
    own = _PUBLISHED.setdefault(group, [])
    own.append(folder)
    remove_made(spark, own[:-2])
    del own[:-2]
    return folder
