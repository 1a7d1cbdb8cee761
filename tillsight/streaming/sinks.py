"""Keyed upsert tables for ``foreachBatch`` sinks, exactly once across restarts.

Each micro-batch (epoch) writes the table's new version to its own folder
``<table>/epoch=<id>`` with overwrite and then appends ``<id>`` to a small
commit list.  Readers take the newest committed version.  When Spark replays
an epoch after a failure it passes the same id, so the replay rebuilds that
same folder from the same previous version: no row is applied twice or lost.

A version is rewritten whole per epoch, so the cost per micro-batch grows with
the table.  That suits result tables keyed by coarse keys (store-days, group-
months, customers); it is the price of staying on plain Parquet without a
transactional table format.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _commits(spark: SparkSession, table_dir: str) -> list[int]:
    try:
        rows = spark.read.parquet(f"{table_dir}/_commits").select("epoch").distinct().collect()
    except AnalysisException:
        return []
    return sorted(r[0] for r in rows)


def latest_epoch(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    epochs = [e for e in _commits(spark, table_dir) if before is None or e < before]
    return epochs[-1] if epochs else None


def read_latest(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (older than ``before`` if given)."""
    e = latest_epoch(spark, table_dir, before)
    return None if e is None else spark.read.parquet(f"{table_dir}/epoch={e}")


def _null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert(
    spark: SparkSession,
    table_dir: str,
    updates: DataFrame,
    keys: list[str],
    epoch_id: int,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Write version ``epoch_id``: the previous version's rows whose key is not
    in ``updates`` (NULL keys match NULL) plus ``updates``; then commit it.
    ``initial`` is the starting table when there is no version yet."""
    prev = read_latest(spark, table_dir, before=epoch_id)
    if prev is None:
        prev = initial
    cols = updates.columns
    if prev is None:
        new = updates
    else:
        keep = prev.join(updates.select(keys), _null_safe_match(prev, updates, keys), "left_anti")
        new = keep.select(cols).unionByName(updates.select(cols))
    return write_version(spark, table_dir, new, epoch_id)


def write_version(spark: SparkSession, table_dir: str, df: DataFrame, epoch_id: int) -> DataFrame:
    """Write ``df`` whole as version ``epoch_id`` and commit it."""
    path = f"{table_dir}/epoch={epoch_id}"
    df.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(epoch_id,)], "epoch bigint").write.mode("append").parquet(f"{table_dir}/_commits")
    return spark.read.parquet(path)


def write_epoch_part(df: DataFrame, folder: str, epoch_id: int) -> None:
    """Append-only output of one epoch (e.g. quarantined lines), written to
    ``<folder>/epoch=<id>`` with overwrite so a replay replaces it."""
    df.write.mode("overwrite").parquet(f"{folder}/epoch={epoch_id}")


def touched(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.select(keys).distinct()


def with_keys_in(table: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``table`` whose key (NULL-safe) is in ``keys_df``."""
    return table.join(keys_df, _null_safe_match(table, keys_df, keys), "left_semi")
