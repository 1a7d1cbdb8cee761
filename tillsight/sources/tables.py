"""Declared schemas of the eight loyalty-card tables and a loader for them.

Every table has an explicit schema: nothing is inferred.  ``load_model`` reads
the tables stored as Parquet (one ``<name>.parquet`` per table under a folder)
and returns them as a :class:`Model` bundle of lazy DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from tillsight.session import stored

MONEY = T.DecimalType(24, 10)
PRICE = T.DecimalType(20, 13)
QUANTITY = T.DecimalType(17, 10)
SUM_MONEY = T.DecimalType(38, 10)

SCHEMAS: dict[str, T.StructType] = {
    "people": T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("customer_name", T.StringType()),
            T.StructField("customer_surname", T.StringType()),
            T.StructField("customer_primary_email", T.StringType()),
            T.StructField("customer_primary_phone", T.StringType()),
        ]
    ),
    "cards": T.StructType(
        [
            T.StructField("customer_card_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
        ]
    ),
    "product_groups": T.StructType(
        [
            T.StructField("group_id", T.LongType()),
            T.StructField("group_name", T.StringType()),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("sku_id", T.LongType()),
            T.StructField("sku_name", T.StringType()),
            T.StructField("group_id", T.LongType()),
        ]
    ),
    "store_prices": T.StructType(
        [
            T.StructField("transaction_store_id", T.LongType()),
            T.StructField("sku_id", T.LongType()),
            T.StructField("sku_purchase_price", PRICE),
            T.StructField("sku_retail_price", PRICE),
        ]
    ),
    "receipts": T.StructType(
        [
            T.StructField("transaction_id", T.LongType()),
            T.StructField("customer_card_id", T.LongType()),
            T.StructField("transaction_summ", MONEY),
            T.StructField("transaction_datetime", T.TimestampNTZType()),
            T.StructField("transaction_store_id", T.LongType()),
        ]
    ),
    "receipt_lines": T.StructType(
        [
            T.StructField("transaction_id", T.LongType()),
            T.StructField("sku_id", T.LongType()),
            T.StructField("sku_amount", QUANTITY),
            T.StructField("sku_summ", MONEY),
            T.StructField("sku_summ_paid", MONEY),
            T.StructField("sku_discount", MONEY),
        ]
    ),
    "as_of": T.StructType([T.StructField("analysis_formation", T.TimestampNTZType())]),
}

# Load order: every parent table comes before the tables that refer to it.
TABLE_ORDER = [
    "people",
    "cards",
    "product_groups",
    "products",
    "store_prices",
    "receipts",
    "receipt_lines",
    "as_of",
]

PRICE_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("price_change_id", T.LongType()),
        T.StructField("transaction_store_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("sku_purchase_price", PRICE),
        T.StructField("sku_retail_price", PRICE),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def difference(a: Column, b: Column) -> Column:
    """Exact difference of two money sums: decimals of full precision would
    lose their last digit in a subtraction."""
    narrow = T.DecimalType(28, 10)
    return (a.cast(narrow) - b.cast(narrow)).cast(SUM_MONEY)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = FEED_LINES_SCHEMA if name == "feed_lines" else SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class Model:
    """The eight tables of one data set, as lazy DataFrames."""

    people: DataFrame
    cards: DataFrame
    product_groups: DataFrame
    products: DataFrame
    store_prices: DataFrame
    receipts: DataFrame
    receipt_lines: DataFrame
    as_of: DataFrame
    _cache: dict = field(default_factory=dict, compare=False, repr=False)
    _unstored: set = field(default_factory=set, compare=False, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.receipts.sparkSession

    @cached_property
    def analysis_time(self):
        """The single analysis time.  Exactly one ``as_of`` row is required,
        since several would multiply every customer row."""
        rows = self.as_of.limit(2).collect()
        if len(rows) != 1 or rows[0][0] is None:
            raise ValueError("as_of must hold exactly one non-null analysis time")
        return rows[0][0]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Model":
        """A copy with some tables replaced (derived caches are not carried over)."""
        return replace(self, _cache={}, _unstored=set(), **tables)

    def memo(self, key, build, store: bool = False):
        """Reuse one DataFrame object per derived table within this bundle.

        With ``store=True`` the second branch that asks for the table gets a
        copy stored in the shared folder, and so do all later ones: Spark can't
        share such branches by itself, since each prunes different columns.  A
        table that is read once is never stored.
        """
        if key not in self._cache:
            self._cache[key] = build()
            if store:
                self._unstored.add(key)
        elif key in self._unstored:
            self._unstored.discard(key)
            self._cache[key] = stored(self._cache[key])
        return self._cache[key]

    def keep(self, *derived) -> None:
        """Store the tables of the ``derived`` functions now, since several
        branches are about to read them."""
        for build in derived:
            build(self)
            build(self)


def load_model(spark: SparkSession, data_dir: str, strict: bool = False) -> Model:
    """Read the eight tables stored as Parquet under ``data_dir``.  With
    ``strict`` the load is rejected when any rule of the data model is broken
    (see ``tillsight.operators.quality``)."""
    tables = {}
    for name in TABLE_ORDER:
        tables[name] = read_table(spark, data_dir, name)
    model = Model(**tables)
    if strict:
        from tillsight.operators.quality import strict_load

        strict_load(model)
    return model


def model_from_frames(frames: dict[str, DataFrame]) -> Model:
    """Build a bundle from DataFrames already in memory (e.g. freshly parsed)."""
    return Model(**{name: conform(frames[name], SCHEMAS[name]) for name in TABLE_ORDER})
