"""Delivery feed: raw text lines of people, cards, transactions and checks
files, parsed into typed rows or quarantined with the first reason they fail.

The dialect is tab-separated and headerless; an unquoted ``NULL`` is a null,
``""`` an empty string; a field holding a tab or quote is quoted with ``"``
and inner quotes are doubled; timestamps are ``dd.MM.yyyy H:mm:ss``; decimals
use a dot.  Parsing is all built-in column functions (a quote-aware split,
regex checks and ``try_`` casts), so it runs inside whole-stage code
generation with no Python in the hot path.

Latest delivery wins per key: the highest (batch_id, line_no).  That is a
maximum over a struct, combined map-side, so a key re-sent many times costs
one row per partition in the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.sources.tables import SCHEMAS

# Split on tabs that are followed by an even number of quotes, i.e. tabs
# outside quoted fields.
_FIELD_SPLIT = '\t(?=(?:[^"]*"[^"]*")*[^"]*$)'
_INTEGER = r"\A-?[0-9]+\z"
# Money and quantities are stored with ten decimals; longer ones could only be rounded.
_DECIMAL = r"\A-?[0-9]+(\.[0-9]{1,10})?\z"
_TIMESTAMP = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-5][0-9])\z"

# Fields of each file kind, in file order, with their role.
KINDS = {
    "people": ("people", ["id", "text", "text", "text", "text"]),
    "cards": ("cards", ["id", "id"]),
    "transactions": ("receipts", ["id", "id", "amount", "time", "id"]),
    "checks": ("receipt_lines", ["id", "id", "amount", "amount", "amount", "amount"]),
}

REASONS = ["field_count", "missing_key", "bad_number", "bad_timestamp"]


def with_kind(feed: DataFrame) -> DataFrame:
    """Add the file kind: the file name up to its first underscore."""
    return feed.withColumn("kind", F.substring_index(F.col("file_name"), "_", 1))


def _raw_fields(line: Column) -> Column:
    return F.split(line, _FIELD_SPLIT, -1)


def _is_quoted(raw: Column) -> Column:
    return raw.rlike(r'(?s)\A".*"\z') & (F.length(raw) >= 2)


def _unquote(raw: Column) -> Column:
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(_is_quoted(raw), inner).when(raw == "NULL", F.lit(None).cast("string")).otherwise(raw)


def _parse_time(text: Column) -> Column:
    """A real calendar time in dd.MM.yyyy H:mm:ss as TIMESTAMP_NTZ, else NULL."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _TIMESTAMP, i).cast("int")

    ok = text.rlike(_TIMESTAMP)
    ts = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), part(6).cast("decimal(8,6)"))
    return F.when(ok, ts)


def _split(feed: DataFrame) -> DataFrame:
    raw = _raw_fields(F.col("line"))
    return feed.withColumn("_raw", raw).withColumn("_n", F.size("_raw"))


def _checked(feed: DataFrame, kind: str) -> DataFrame:
    """Lines of one kind with typed fields and the first failing reason (NULL
    when accepted).  Built in stages (split, field texts, flags) so each
    field's text is computed once and referenced by name."""
    table, roles = KINDS[kind]
    schema = SCHEMAS[table]
    base = ["line_id", "batch_id", "file_name", "line_no", "line"]
    df = _split(feed)
    df = df.select(*base, "_n", *[_unquote(F.get(F.col("_raw"), i)).alias(f"_t{i}") for i in range(len(roles))])
    missing, bad_number, bad_time, typed = [], [], [], []
    for i, (role, field) in enumerate(zip(roles, schema.fields)):
        t = F.col(f"_t{i}")
        if role == "id":
            value = t.try_cast("bigint")
            missing.append(t.isNull())
            bad_number.append(t.isNotNull() & (~t.rlike(_INTEGER) | value.isNull()))
        elif role == "amount":
            value = t.try_cast(field.dataType)
            bad_number.append(t.isNotNull() & (~t.rlike(_DECIMAL) | value.isNull()))
        elif role == "time":
            value = _parse_time(t)
            bad_time.append(t.isNotNull() & value.isNull())
        else:
            value = t
        typed.append(value.cast(field.dataType).alias(field.name))

    def any_of(conds):
        if not conds:
            return F.lit(False)
        return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])

    reason = (
        F.when(F.col("_n") != len(roles), "field_count")
        .when(any_of(missing), "missing_key")
        .when(any_of(bad_number), "bad_number")
        .when(any_of(bad_time), "bad_timestamp")
    )
    return df.select(*base, reason.alias("reason"), *typed)


def checked_lines(feed: DataFrame, kind: str) -> DataFrame:
    """Lines of files of one kind, typed, with ``reason`` NULL when accepted."""
    return _checked(with_kind(feed).filter(F.col("kind") == kind), kind)


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Every delivered line that fails parsing for its file's kind, with the
    first failing reason.  Lines of an unknown kind are quarantined too."""
    k = with_kind(feed)
    parts = [
        _checked(k.filter(F.col("kind") == kind), kind).select(
            "line_id", "batch_id", "file_name", "line_no", "line", "reason"
        )
        for kind in KINDS
    ]
    unknown = k.filter(~F.col("kind").isin(list(KINDS))).select(
        "line_id", "batch_id", "file_name", "line_no", "line", F.lit("unknown_kind").alias("reason")
    )
    out = parts[0]
    for p in parts[1:] + [unknown]:
        out = out.unionByName(p)
    return out.filter(F.col("reason").isNotNull())


def latest_per_key(accepted: DataFrame, key: str, columns: list[str], keep_batch: bool = False) -> DataFrame:
    order = ["batch_id", "line_no"]
    best = accepted.groupBy(key).agg(F.max(F.struct(*order, *[c for c in columns if c != key])).alias("_w"))
    out = [F.col(key)] + [F.col(f"_w.{c}").alias(c) for c in columns if c != key]
    if keep_batch:
        out.append(F.col("_w.batch_id").alias("batch_id"))
    return best.select(*out).select(*columns, *(["batch_id"] if keep_batch else []))


def parse_feed_transactions(feed: DataFrame) -> DataFrame:
    """Accepted transaction lines as receipts, latest delivery per id, with
    the batch that delivered it."""
    ok = checked_lines(feed, "transactions").filter(F.col("reason").isNull())
    cols = [f.name for f in SCHEMAS["receipts"].fields]
    return latest_per_key(ok, "transaction_id", cols, keep_batch=True)


def parse_feed_receipt_lines(feed: DataFrame) -> DataFrame:
    """Every accepted checks line (double scans included), keyed by line_id."""
    ok = checked_lines(feed, "checks").filter(F.col("reason").isNull())
    return ok.select("line_id", "batch_id", *[f.name for f in SCHEMAS["receipt_lines"].fields])


def parse_feed_people(feed: DataFrame) -> DataFrame:
    """Accepted people lines, latest delivery per customer id, text kept as sent."""
    ok = checked_lines(feed, "people").filter(F.col("reason").isNull())
    return latest_per_key(ok, "customer_id", [f.name for f in SCHEMAS["people"].fields])


def parse_feed_cards(feed: DataFrame) -> DataFrame:
    """Accepted card lines, latest delivery per card id."""
    ok = checked_lines(feed, "cards").filter(F.col("reason").isNull())
    return latest_per_key(ok, "customer_card_id", [f.name for f in SCHEMAS["cards"].fields])


def upsert(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key was not delivered, kept exactly (repeats
    included), plus every delivered row once."""
    cols = stored.columns
    keys = delivered.select(key).distinct()
    return stored.join(keys, key, "left_anti").select(cols).unionByName(delivered.select(cols))
