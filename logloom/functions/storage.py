"""Where jobs keep the tables they write.

Stored tables live under the shared folder the cluster names in `spark.checkpoint.dir`
(or `logloom.output.dir` when set).  Only a local-mode session without either setting gets
a fresh scratch folder, which is then registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def output_root(spark: SparkSession) -> str:
    """Folder for stored tables: `logloom.output.dir`, else the session's checkpoint folder."""
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("logloom.output.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
        root = tempfile.mkdtemp(prefix="logloom-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Location of a stored table under the output folder; one that is added to run by run has
    a location for each `source`."""
    of_source = "-" + hashlib.sha1(source.encode()).hexdigest()[:12] if source is not None else ""
    return os.path.join(output_root(spark), "tables", name + of_source)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True where the store of `path` holds a file or folder of that name."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write `df` as Parquet partitioned by `partition_by`, replacing what a previous run
    wrote, so a rerun on the same input gives the same table.

    Rows of a folder are brought together first, so the number of files follows from the size
    of the data and not from the number of tasks; large folders are split over several tasks."""
    together = df.hint("rebalance", *[F.col(c) for c in partition_by])
    together.sortWithinPartitions(*partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def _delete(spark: SparkSession, path: str) -> None:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder for tables of a job's own, which goes when the application ends or, if it comes
    first, the surrounding `temporary_tables` block."""
    path = os.path.join(output_root(spark), "materialized", f"{name}-{uuid.uuid4().hex}")
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(location)
    store.deleteOnExit(location)
    if (made := _made.get()) is not None:
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that jobs write for their own use when the block ends.

    What a job returns may read such tables, so it has to be used within the block."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            _delete(spark, path)


def materialize(spark: SparkSession, df: DataFrame, name: str = "shared") -> DataFrame:
    """Write `df` once as a Parquet table under the shared output folder and read it back,
    so several consumers read one computed result instead of each re-running its plan.

    This cuts the lineage like a reliable checkpoint (it survives lost executors) but
    computes `df` only once.  Each call writes a new folder; see `temporary_tables` for its end."""
    path = os.path.join(_new_folder(spark, name), "table")
    df.write.parquet(path)
    return spark.read.parquet(path)


class SharedTables:
    """Tables one job writes for its own use under the shared output folder.

    `save` works like `materialize`; `drop` deletes one table once nothing reads it any
    more, and `close` (or leaving a `with` block) deletes all that are left.  Only folders
    this object made are ever deleted."""

    def __init__(self, spark: SparkSession, name: str = "job"):
        self._spark = spark
        self._root = _new_folder(spark, name)
        self._tables: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` and return the stored table."""
        path = os.path.join(self._root, str(len(self._tables)))
        df.write.parquet(path)
        self._tables.append((self._spark.read.schema(df.schema).parquet(path), path))
        return self._tables[-1][0]

    def drop(self, table: DataFrame) -> None:
        """Delete a table returned by `save`; no plan may read it afterwards."""
        for saved, path in self._tables:
            if saved is table:
                _delete(self._spark, path)

    def close(self) -> None:
        """Delete every table of this job."""
        _delete(self._spark, self._root)

    def __enter__(self) -> SharedTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()
