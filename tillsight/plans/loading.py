"""A load that keeps every row that meets the rules of the data model and puts the
others aside, so that one bad row doesn't block the rest.

Tables load parents first, and a row that refers to a rejected parent is rejected
too.  Equal rows of a keyed table are looked at once, with their number, so a row
repeated many times needs no large task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.quality import FOREIGN_KEYS, PATTERN_RULES, PRIMARY_KEYS, REQUIRED_COLUMNS
from tillsight.plans.lasting import TableSet, build
from tillsight.session import discard, stored
from tillsight.sources.tables import SCHEMAS, TABLE_ORDER, Model


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def judged_rows(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``table`` with ``outcome`` and ``row_count``: the first reason
    to reject them ('null', 'pattern', 'key', 'orphan'), or 'accepted'.
    ``parents`` are the accepted tables so far.

    'key' stands for rows of a key that has different ones.  Rows of a keyed
    table are distinct, and ``row_count`` tells how often each is there."""
    columns, key = rows.columns, dict(PRIMARY_KEYS).get(table)
    if key:
        rows = rows.groupBy(columns).agg(F.count(F.lit(1)).alias("row_count"))
        # Rows without a key are rejected anyway; they needn't meet in one task.
        apart = F.when(F.col(key).isNull(), F.xxhash64(*columns))
        rows = rows.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(key, apart)))
    else:
        rows = rows.withColumns({"row_count": F.lit(1).cast("long"), "_versions": F.lit(1)})
    orphan = []
    for _, child, column, parent, parent_key in FOREIGN_KEYS:
        if child == table:
            known = parents[parent].select(F.col(parent_key).alias("_parent")).distinct()
            rows = rows.join(known, F.col(column) == F.col("_parent"), "left").withColumn(f"_{column}", F.col("_parent").isNull()).drop("_parent")
            orphan.append(F.col(column).isNotNull() & F.col(f"_{column}"))
    missing = [F.col(c).isNull() for c in REQUIRED_COLUMNS.get(table, [])]
    wrong = [F.coalesce(~F.col(column).rlike(pattern), F.lit(False)) for t, _, column, pattern in PATTERN_RULES if t == table]
    outcome = (
        F.when(_any(missing), "null").when(_any(wrong), "pattern").when(F.col("_versions") > 1, "key").when(_any(orphan), "orphan").otherwise("accepted")
    )
    return rows.select(*columns, outcome.alias("outcome"), "row_count")


def load_with_quarantine(m: Model, tables: TableSet, inputs: str) -> DataFrame:
    """Load ``m`` into ``tables``: each table with its accepted rows, and
    ``<table>_quarantine`` with its rejected ones, their outcome and number.
    Further copies of an accepted row of a keyed table are rejected as 'repeat'.
    Returns the number of rows per table and outcome.  A stopped load is carried
    on if ``inputs``, which identifies the rows of ``m``, is the same."""
    judged: dict[str, DataFrame] = {}

    def outcome_of(table: str) -> DataFrame:
        if table not in judged:
            parents = {parent: tables.read(parent) for _, child, _, parent, _ in FOREIGN_KEYS if child == table}
            judged[table] = stored(judged_rows(table, m.table(table), parents))
        return judged[table]

    def accepted(table: str) -> DataFrame:
        return outcome_of(table).filter("outcome = 'accepted'").select(SCHEMAS[table].names)

    def rejected(table: str) -> DataFrame:
        rows = outcome_of(table)
        repeats = rows.filter("outcome = 'accepted' and row_count > 1").withColumns({"outcome": F.lit("repeat"), "row_count": F.col("row_count") - 1})
        return rows.filter("outcome <> 'accepted'").unionByName(repeats)

    makers = {}
    for table in TABLE_ORDER:
        makers[table] = lambda table=table: accepted(table)
        makers[f"{table}_quarantine"] = lambda table=table: rejected(table)
    build(tables, inputs, makers)
    discard(*judged.values())
    counts = []
    for table in TABLE_ORDER:
        counts.append(tables.read(table).select(F.lit("accepted").alias("outcome"), F.lit(1).cast("long").alias("row_count")).withColumn("table_name", F.lit(table)))
        counts.append(tables.read(f"{table}_quarantine").select("outcome", "row_count", F.lit(table).alias("table_name")))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "outcome").agg(F.sum("row_count").alias("row_count"))
