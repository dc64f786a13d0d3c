"""Where jobs write: the cluster's shared folder, named by ``spark.checkpoint.dir``.

Written tables and lineage cuts must survive the loss of any executor, so they
go to the shared (distributed) folder the session is configured with, never to
a machine-local temporary folder. Every run writes into a folder of its own
and never removes anything it did not create.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the cluster names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a folder every executor can reach"
    )


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one output of one run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


# Folders written by ``stored`` inside each open ``intermediate_tables`` block, innermost last.
_open_blocks: list[list[str]] = []
# Folder of every stored table that is still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the stored copy.

    This cuts the lineage: later passes read the compact columnar copy, and a
    lost executor recomputes from it rather than from the original inputs.
    """
    path = new_output_path(df.sparkSession, name)
    if _open_blocks:
        _open_blocks[-1].append(path)
    df.write.parquet(path)
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[result] = path
    return result


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def discard(table: DataFrame) -> None:
    """Remove a table that :func:`stored` returned, once nothing reads it any more."""
    folder = _folders.pop(table)
    for block in _open_blocks:
        if folder in block:
            block.remove(folder)
    _remove(table.sparkSession, folder)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove the tables that ``stored`` writes inside the block when it ends.

    The block gets a function ``keep(df, name)`` that stores a result and spares
    it. Nothing else computed in the block may be read afterwards. Only folders
    that the block itself wrote are removed.
    """
    written: list[str] = []
    kept: list[str] = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        result = stored(df, name)
        kept.append(written.pop())
        return result

    _open_blocks.append(written)
    try:
        yield keep
    finally:
        _open_blocks.pop()
        if _open_blocks:
            _open_blocks[-1].extend(kept)
        for folder in written:
            _remove(spark, folder)
