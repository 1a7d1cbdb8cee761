"""Load-time rules of the data model, checked as queries that return the
violating rows: text format patterns, primary keys, foreign keys and required
columns.  ``strict_load`` rejects a whole load when any rule is broken.

Each check is one scan with a map-side pre-aggregate (counts per key or per
value) before any shuffle, so a key repeated a million times costs one row
in the exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.sources.tables import Model

# Format rules of the data model, anchored with \A and \z so that a trailing
# newline fails (Java's $ would accept it).  Only the listed letters count.
NAME_PATTERN = r"\A[А-ЯЁA-Z][а-яёa-z\- ]*\z"
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
PHONE_PATTERN = r"\A\+7[0-9]{10}\z"
# Group and SKU names: Russian and Latin letters, digits, white space and the
# ASCII punctuation !"#$%&()*+,-./:;<=>?@[\]^_`{|}~ (no apostrophe).
CATALOG_NAME_PATTERN = r"\A[А-ЯЁа-яёA-Za-z0-9 \t\n\r\f\x0B!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]*\z"

PATTERN_RULES = [
    ("people", "customer_id", "customer_name", NAME_PATTERN),
    ("people", "customer_id", "customer_surname", NAME_PATTERN),
    ("people", "customer_id", "customer_primary_email", EMAIL_PATTERN),
    ("people", "customer_id", "customer_primary_phone", PHONE_PATTERN),
    ("product_groups", "group_id", "group_name", CATALOG_NAME_PATTERN),
    ("products", "sku_id", "sku_name", CATALOG_NAME_PATTERN),
]

PRIMARY_KEYS = [
    ("people", "customer_id"),
    ("cards", "customer_card_id"),
    ("product_groups", "group_id"),
    ("products", "sku_id"),
    ("receipts", "transaction_id"),
]

# (relation label, child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("cards.customer_id", "cards", "customer_id", "people", "customer_id"),
    ("products.group_id", "products", "group_id", "product_groups", "group_id"),
    ("store_prices.sku_id", "store_prices", "sku_id", "products", "sku_id"),
    ("receipts.customer_card_id", "receipts", "customer_card_id", "cards", "customer_card_id"),
    ("receipt_lines.sku_id", "receipt_lines", "sku_id", "products", "sku_id"),
]

REQUIRED_COLUMNS = {
    "people": ["customer_id"],
    "cards": ["customer_card_id", "customer_id"],
    "product_groups": ["group_id"],
    "products": ["sku_id", "group_id"],
    "store_prices": ["transaction_store_id", "sku_id"],
    "receipts": ["transaction_id", "customer_card_id", "transaction_store_id"],
    "receipt_lines": ["transaction_id", "sku_id"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def pattern_violations(m: Model) -> DataFrame:
    """One row per distinct (table, key, column, value) breaking its format
    rule.  NULL passes every rule."""
    frames = []
    for table, key, column, pattern in PATTERN_RULES:
        v = F.col(column)
        frames.append(
            m.table(table)
            .filter(v.isNotNull() & ~v.rlike(pattern))
            .select(
                F.lit(table).alias("table_name"),
                F.col(key).alias("key_value"),
                F.lit(column).alias("column_name"),
                v.alias("value"),
            )
        )
    return _union(frames).distinct()


def key_violations(m: Model) -> DataFrame:
    """Primary-key values held by two or more rows, with their row count."""
    frames = [
        m.table(table)
        .filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "row_count")
        for table, key in PRIMARY_KEYS
    ]
    return _union(frames)


def orphan_violations(m: Model) -> DataFrame:
    """Foreign-key values naming no parent row, with the child rows holding them."""
    frames = []
    for label, child, ccol, parent, pcol in FOREIGN_KEYS:
        counts = (
            m.table(child)
            .filter(F.col(ccol).isNotNull())
            .groupBy(F.col(ccol).alias("missing_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parents = m.table(parent).select(F.col(pcol).alias("missing_value")).distinct()
        frames.append(
            counts.join(parents, "missing_value", "left_anti").select(
                F.lit(label).alias("relation"), "missing_value", "row_count"
            )
        )
    return _union(frames)


def null_violations(m: Model) -> DataFrame:
    """NULL counts of required columns, one scan per table; zero counts give no row."""
    frames = []
    for table, columns in REQUIRED_COLUMNS.items():
        counts = m.table(table).agg(
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns]
                )
            ).alias("s")
        )
        frames.append(
            stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.null_count").filter(
                F.col("null_count") > 0
            )
        )
    return _union(frames)


def validation_summary(m: Model) -> DataFrame:
    """Violations per table and rule, non-zero counts only."""
    pattern = pattern_violations(m).groupBy("table_name").agg(F.count(F.lit(1)).alias("violation_count"))
    key = key_violations(m).groupBy("table_name").agg(F.count(F.lit(1)).alias("violation_count"))
    child_of = F.split(F.col("relation"), r"\.").getItem(0)
    orphan = (
        orphan_violations(m)
        .groupBy(child_of.alias("table_name"))
        .agg(F.sum("row_count").alias("violation_count"))
    )
    null = null_violations(m).groupBy("table_name").agg(F.sum("null_count").alias("violation_count"))
    parts = [
        df.select("table_name", F.lit(rule).alias("rule"), F.col("violation_count").cast("long"))
        for rule, df in [("pattern", pattern), ("key", key), ("orphan", orphan), ("null", null)]
    ]
    return _union(parts).filter(F.col("violation_count") > 0)


class LoadRejected(ValueError):
    """A strict load found broken rules; ``summary`` lists them."""

    def __init__(self, summary: list):
        self.summary = summary
        super().__init__(
            "load rejected: " + ", ".join(f"{r['table_name']}.{r['rule']}={r['violation_count']}" for r in summary)
        )


def strict_load(m: Model) -> Model:
    """Return the bundle when every rule holds, else raise :class:`LoadRejected`
    (the summary is small: one row per table and rule)."""
    broken = validation_summary(m).collect()
    if broken:
        raise LoadRejected([r.asDict() for r in broken])
    return m


def strict_load_report(m: Model) -> DataFrame:
    """Per table: rows read, violations found and whether a strict load
    accepts the data set (all tables are rejected together)."""
    summary = validation_summary(m).groupBy("table_name").agg(F.sum("violation_count").alias("violation_count"))
    counts = _union(
        [m.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
         for t in ["people", "cards", "product_groups", "products", "store_prices", "receipts",
                   "receipt_lines", "as_of"]]
    )
    report = counts.join(summary, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("violation_count", F.lit(0)).cast("long").alias("violation_count")
    )
    total = report.agg(F.sum("violation_count").alias("_total"))
    return report.crossJoin(F.broadcast(total)).select(
        "table_name", "row_count", "violation_count", (F.col("_total") == 0).alias("accepted")
    )


# DuckDB statements stating what the checks return (RE2 full matches).
_DUCK_NAME = r"[А-ЯЁA-Z][а-яёa-z\- ]*"
_DUCK_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
_DUCK_PHONE = r"\+7[0-9]{10}"
_DUCK_CATALOG = r"[А-ЯЁа-яёA-Za-z0-9 \t\n\r\f\x0B!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]*"


def _duck_rule(table, key, column, pattern):
    escaped = pattern.replace("'", "''")
    return (
        f"SELECT '{table}' AS table_name, {key} AS key_value, '{column}' AS column_name, {column} AS value "
        f"FROM {table} WHERE {column} IS NOT NULL AND NOT regexp_full_match({column}, '{escaped}', 's')"
    )


PATTERN_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    _duck_rule(t, k, c, p)
    for t, k, c, p in [
        ("people", "customer_id", "customer_name", _DUCK_NAME),
        ("people", "customer_id", "customer_surname", _DUCK_NAME),
        ("people", "customer_id", "customer_primary_email", _DUCK_EMAIL),
        ("people", "customer_id", "customer_primary_phone", _DUCK_PHONE),
        ("product_groups", "group_id", "group_name", _DUCK_CATALOG),
        ("products", "sku_id", "sku_name", _DUCK_CATALOG),
    ]
) + ")"

KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS row_count FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in PRIMARY_KEYS
)

ORPHAN_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS relation, {cc} AS missing_value, count(*) AS row_count FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for label, c, cc, p, pc in FOREIGN_KEYS
)

NULL_VIOLATIONS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items()
    for c in cols
) + ") WHERE null_count > 0"

VALIDATION_SUMMARY_SQL = f"""
SELECT * FROM (
  SELECT table_name, 'pattern' AS rule, count(*) AS violation_count FROM ({PATTERN_VIOLATIONS_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'key', count(*) FROM ({KEY_VIOLATIONS_SQL}) GROUP BY 1
  UNION ALL SELECT split_part(relation, '.', 1), 'orphan', sum(row_count)::BIGINT FROM ({ORPHAN_VIOLATIONS_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'null', sum(null_count)::BIGINT FROM ({NULL_VIOLATIONS_SQL}) GROUP BY 1
) WHERE violation_count > 0
"""
