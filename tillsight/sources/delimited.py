"""Delimited text import and export in the loyalty data dialect.

Headerless; any delimiter (tab or comma in practice); an unquoted ``NULL`` is
a null; fields holding the delimiter, a quote or a line break are quoted with
``"`` and inner quotes doubled; timestamps ``dd.MM.yyyy H:mm:ss`` with a
one-digit hour where it applies; decimals with a dot.  Spark's CSV source
and sink do the work, with the declared schema (never inferred) and
whitespace trimming off so text reads back byte for byte.  Output folders
hold one part file per task.

One difference from the dialect is accepted: Spark also reads a quoted
``"NULL"`` as null, so the literal text NULL may come back as null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.tables import SCHEMAS, TABLE_ORDER, Model

TIMESTAMP_FORMAT = "dd.MM.yyyy H:mm:ss"


def _options(sep: str) -> dict[str, str]:
    return {
        "sep": sep,
        "header": "false",
        "nullValue": "NULL",
        "quote": '"',
        "escape": '"',
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write a table as headerless delimited text (replacing ``path``)."""
    df.write.mode("overwrite").options(**_options(sep)).option("lineSep", "\n").csv(path)


def read_delimited(spark: SparkSession, table: str, path: str, sep: str = "\t", strict: bool = True) -> DataFrame:
    """Read one table's delimited text with its declared schema.  ``strict``
    fails on the first malformed row, as a constrained import does."""
    return (
        spark.read.schema(SCHEMAS[table])
        .options(**_options(sep))
        .option("multiLine", "true")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .csv(path)
    )


def export_model(m: Model, out_dir: str, sep: str = "\t") -> dict[str, str]:
    """Export all eight tables, one folder each; returns the folders."""
    paths = {}
    for name in TABLE_ORDER:
        paths[name] = f"{out_dir}/{name}"
        write_delimited(m.table(name), paths[name], sep)
    return paths


def load_delimited_model(spark: SparkSession, paths: dict[str, str], sep: str = "\t", strict: bool = False) -> Model:
    """Load all eight tables from delimited folders, parents before children.
    With ``strict`` the load is rejected when any rule of the data model is
    broken, as a constrained import would."""
    model = Model(**{name: read_delimited(spark, name, paths[name], sep) for name in TABLE_ORDER})
    if strict:
        from tillsight.operators.quality import strict_load

        strict_load(model)
    return model


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality (repeated rows count), by a two-way ``exceptAll``."""
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def export_delimited_roundtrip(m: Model, out_dir: str, sep: str = "\t", verify: bool = True) -> DataFrame:
    """Export receipts and receipt lines, read them back with the declared
    schema and return the receipts read back.  With ``verify`` both tables
    must read back equal as multisets, else ``ValueError``."""
    spark = m.spark
    back = {}
    for name in ["receipts", "receipt_lines"]:
        write_delimited(m.table(name), f"{out_dir}/{name}", sep)
        back[name] = read_delimited(spark, name, f"{out_dir}/{name}", sep)
    if verify:
        for name, df in back.items():
            if not same_rows(m.table(name), df):
                raise ValueError(f"{name} did not read back unchanged")
    return back["receipts"]


def export_model_roundtrip(m: Model, out_dir: str, sep: str = "\t") -> DataFrame:
    """Export all eight tables, load them back parents first and report the
    rows read back per table."""
    spark = m.spark
    loaded = load_delimited_model(spark, export_model(m, out_dir, sep), sep)
    counts = [
        loaded.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_ORDER
    ]
    return reduce(DataFrame.unionByName, counts)
