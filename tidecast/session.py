"""Spark session and storage settings shared by the jobs."""

from __future__ import annotations

import atexit
import contextlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_session(master: str | None = None, app_name: str = "tidecast", shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Times are handled in UTC, adaptive execution re-plans joins and merges small
    shuffle partitions, and Arrow carries data to the per-series model fit.
    On a cluster, pass no ``master``: the launcher decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # One BLAS thread per Python worker: the per-series fits already run one
        # task per core, and nested threading would oversubscribe the cores.
        "spark.executorEnv.OMP_NUM_THREADS": "1",
        "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
        "spark.executorEnv.MKL_NUM_THREADS": "1",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``; a session without that setting (a local
    run or a test) uses a folder under its warehouse, which executors share too.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        current = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


_saved: dict[str, SparkSession] = {}


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and
    read it back, so later stages (and executors that are lost and replaced)
    start from the saved files instead of the whole upstream plan.

    Writing a table computes the plan once; an unpersisted ``checkpoint()``
    would compute it twice (once to count, once to save).  The table stays until
    ``drop_saved`` or the end of this Python process."""
    return save_table(df, name)[0]


def save_table(df: DataFrame, name: str = "stage") -> tuple[DataFrame, str]:
    """``cut_lineage`` that also returns the table's path, for ``drop_saved``."""
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    _saved[path] = spark
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def drop_saved(path: str) -> None:
    """Delete a table made by ``save_table`` in this process; other paths are left alone."""
    spark = _saved.pop(path, None)
    if spark is None:
        return
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _drop_all_saved() -> None:
    for path, spark in list(_saved.items()):
        if spark.sparkContext._jsc is None:  # already stopped: its gateway cannot delete
            continue
        with contextlib.suppress(Exception):  # the process is ending; a lost gateway must not mask its result
            drop_saved(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for intermediate tables of a job."""
    return os.path.join(checkpoint_dir(spark), name)


def put_package_on_worker_path(spark: SparkSession) -> None:
    """Let Python workers import this package from where the caller did.

    That is enough where executors see the caller's folders; elsewhere ship the
    package with ``--py-files``, which workers search as well."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def compute_partitions(spark: SparkSession, per_core: int = 4) -> int:
    """Partition count for CPU-heavy grouped work (the per-series fit).

    Series data is small in bytes but costly to fit, so adaptive execution would
    merge it into a few partitions and leave cores idle; a fixed count of a few
    partitions per core keeps every core busy and is not merged."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism * per_core, shuffle)


ROWS_PER_PARTITION = 500_000


def row_partitions(*tables: DataFrame) -> int:
    """Partition count that gives a task about ``ROWS_PER_PARTITION`` rows of ``tables``, so that
    the memory of a task stays the same however large they are.

    Adaptive execution merges shuffle partitions by their compressed size; narrow rows with
    similar keys take many times that size once they are sorted or grouped.  Counting a table
    read from Parquet reads only the footers of its files."""
    rows = sum(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, partitions_for(rows))


def partitions_for(rows: int) -> int:
    """Partitions that hold ``ROWS_PER_PARTITION`` of ``rows`` rows each."""
    return -(-rows // ROWS_PER_PARTITION)
