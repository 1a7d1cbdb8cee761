"""The current tables: the given ones with all deliveries applied, kept in a
lasting place that every later job and session reads.

Batches are applied in their order, some at a time, and each group of batches is
one switch of all tables.  New rows are added as a folder; only folders that hold
a replaced row are written anew, so a delivery of new receipts leaves the stored
ones alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.plans.lasting import TableSet
from tillsight.session import discard, stored
from tillsight.sources import feed as feeds
from tillsight.sources.tables import SCHEMAS, TABLE_ORDER, Model

# Tables that deliveries change, with their file kind and key.
KEYED = {"receipts": ("transactions", "transaction_id"), "people": ("people", "customer_id"), "cards": ("cards", "customer_card_id")}
BATCHES_AT_ONCE = 50
MOST_FOLDERS = 40


def _digests(feed: DataFrame) -> DataFrame:
    """Per batch a digest of its lines, whatever their order."""
    lines = F.xxhash64("line_id", "file_name", "line_no", "line").cast("decimal(38,0)")
    return feed.groupBy("batch_id").agg(F.concat_ws("-", F.count(F.lit(1)), F.sum(lines)).alias("digest"))


def _fits(tables: TableSet, inputs: str, digests: DataFrame) -> bool:
    """Whether the stored state is the given tables plus the first batches of the feed."""
    if not tables.tables or tables.inputs != inputs:
        return False
    applied = tables.read("applied_batches")
    last = applied.agg(F.max("batch_id")).first()[0]
    if last is None:
        return True
    due = digests.filter(F.col("batch_id") <= last)
    return due.exceptAll(applied).isEmpty() and applied.exceptAll(due).isEmpty()


def _replace(tables: TableSet, table: str, rows: DataFrame, key: str) -> list[str]:
    """The folders of ``table`` once ``rows`` have replaced those of their key."""
    own, schema = tables.tables[table], SCHEMAS[table]
    keys = rows.select(key).distinct()
    folder = F.regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1)
    held = tables.read(table, schema).select(key, folder.alias("folder")).join(keys, key, "left_semi")
    touched = {r.folder for r in held.select("folder").distinct().collect()}  # a table has few folders
    out = [name for name in own if name not in touched]
    if len(own) > MOST_FOLDERS:
        touched, out = {*own}, []
    if touched:
        paths = [f"{tables.folder}/{name}" for name in own if name in touched]
        left = tables.spark.read.schema(schema).parquet(*paths).join(keys, key, "left_anti").select(schema.names)
        out.append(tables.write(table, left))
    return [*out, tables.write(table, rows.select(schema.names))]


def _apply(tables: TableSet, feed: DataFrame, digests: DataFrame, inputs: str, finished: bool) -> None:
    now = dict(tables.tables)
    for table, (kind, key) in KEYED.items():
        accepted = feeds.checked_lines(feed, kind).filter("reason is null")
        latest = stored(feeds.latest_per_key(accepted, key, SCHEMAS[table].names))
        now[table] = _replace(tables, table, latest, key)
        discard(latest)
    lines = feeds.parse_feed_receipt_lines(feed).select(SCHEMAS["receipt_lines"].names)
    for table, rows in (("receipt_lines", lines), ("quarantine", feeds.feed_quarantine(feed)), ("applied_batches", digests)):
        folders = now[table]
        if len(folders) > MOST_FOLDERS:
            # The first folder is the largest by far; the deliveries since are put together.
            later = tables.spark.read.parquet(*[f"{tables.folder}/{name}" for name in folders[1:]])
            folders = [folders[0], tables.write(table, later)]
        now[table] = [*folders, tables.write(table, rows)]
    tables.switch(now, inputs, finished)


def update_current(m: Model, feed: DataFrame, tables: TableSet, inputs: str, at_once: int = BATCHES_AT_ONCE) -> TableSet:
    """Bring the current tables under ``tables`` up to date and return them.

    ``inputs`` identifies the given tables of ``m``.  If they have changed, or an
    applied batch has, or a batch has come that belongs before an applied one, the
    tables are made anew; else only new batches are applied.  Each switch covers up
    to ``at_once`` batches and names them, so a job that is stopped goes on at the
    first batch not applied.  Rejected lines go to the table ``quarantine``."""
    digests = _digests(feed)
    if not _fits(tables, inputs, digests):
        new = {name: [tables.write(name, m.table(name))] for name in TABLE_ORDER}
        new["quarantine"] = [tables.write("quarantine", feeds.feed_quarantine(feed.limit(0)))]
        new["applied_batches"] = [tables.write("applied_batches", digests.limit(0))]
        tables.switch(new, inputs, feed.isEmpty())
    while True:
        pending = digests.join(tables.read("applied_batches"), "batch_id", "left_anti").orderBy("batch_id")
        ids = [r.batch_id for r in pending.select("batch_id").limit(at_once + 1).collect()]
        if not ids:
            return tables
        some = F.col("batch_id").isin(ids[:at_once])
        _apply(tables, feed.filter(some), digests.filter(some), inputs, len(ids) <= at_once)


def current_model(spark: SparkSession, folder: str) -> Model:
    """The current tables as the last finished job left them under ``folder``."""
    return model_of(TableSet(spark, folder, published=True))


def model_of(tables: TableSet) -> Model:
    return Model(**{name: tables.read(name, SCHEMAS[name]) for name in TABLE_ORDER})
