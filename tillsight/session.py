"""Session helpers: a local session for development and the shared folder
where jobs store derived tables and checkpoints."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillsight") -> SparkSession:
    """A local session sized for development runs and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set by the deployment (a folder every executor can
    reach).  Only a local session without the setting gets a fresh private
    folder, so that development runs work out of the box.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local[") or spark.sparkContext.master == "local":
        path = tempfile.mkdtemp(prefix="tillsight-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so that the
    branches and rounds that read it neither repeat its work nor depend on the
    executors that did it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


_stored: dict[int, tuple[DataFrame, str]] = {}


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as a table of its own, whose known
    size lets Spark choose how to join it.  ``discard`` removes it; whatever is
    left goes when the program ends."""
    path = f"{job_dir(df.sparkSession, 'step')}"
    df.write.parquet(path, compression="zstd")
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    if not _stored:
        atexit.register(discard_all)
    _stored[id(table)] = (table, path)
    return table


def discard(*tables: DataFrame | None) -> None:
    """Remove tables that ``stored`` wrote and nothing reads any more.  Spark
    removes the shuffle files behind them once their plans are collected."""
    spark = None
    for table in tables:
        found = _stored.pop(id(table), None)
        if found:
            spark, path = found[0].sparkSession, found[1]
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    if spark is not None:
        spark._jvm.System.gc()


def discard_all() -> None:
    """Remove all tables that ``stored`` wrote in this program."""
    try:
        discard(*[table for table, _ in _stored.values()])
    except Exception:  # the session is gone, and with it the way to reach the folder
        _stored.clear()


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tillsight/{name}-{uuid.uuid4().hex[:12]}"
