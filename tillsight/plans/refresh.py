"""Jobs that write: the derived tables and the three offer kinds.

Results go to lasting tables that change in one step (see ``lasting``).  A job
that is stopped and started again keeps the tables it had finished.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import customers, facts, groups, offers, quality
from tillsight.plans.lasting import TableSet, build
from tillsight.sources import feed as feeds
from tillsight.sources.tables import FEED_LINES_SCHEMA, Model


def merged_receipts(m: Model, feed_lines: DataFrame) -> DataFrame:
    """The receipts table after all delivery batches, as one lazy plan."""
    winners = feeds.parse_feed_transactions(feed_lines).drop("batch_id")
    return feeds.upsert(m.receipts, winners, "transaction_id")


def merged_people(m: Model, feed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """People and cards after all delivery batches, as lazy plans."""
    people = feeds.upsert(m.people, feeds.parse_feed_people(feed_lines), "customer_id")
    cards = feeds.upsert(m.cards, feeds.parse_feed_cards(feed_lines), "customer_card_id")
    return people, cards


# ------------------------------------------------------------ derived tables

DERIVED_ORDER = ["purchase_history", "purchase_periods", "customer_profiles", "group_profiles"]
# What offers need beside the customer table: exact terms of visit intervals.
_CUSTOMER_TERMS = ["customer_id", "_distinct_times", "_span_micros"]


def derived_makers(m: Model, tables: TableSet) -> dict[str, Callable[[], DataFrame]]:
    """How to make each derived table and the wider tables that they and the offers
    read, in an order in which later ones read earlier ones as stored."""
    s = m.with_tables()

    def with_history() -> Model:
        s._cache.setdefault("receipt_groups", tables.read("receipt_groups"))
        return s

    def with_measures() -> Model:
        measures = tables.read("group_measures")
        s._cache.update(group_profiles_full=measures, purchase_periods=measures.select(facts.PERIOD_COLUMNS))
        return s

    return {
        "receipt_groups": lambda: facts.receipt_groups(m),
        "purchase_history": lambda: facts.purchase_history(with_history()),
        "customer_profiles": lambda: customers.customer_profiles(s),
        "customer_terms": lambda: customers.customer_features_full(s).select(_CUSTOMER_TERMS),
        "group_measures": lambda: groups.group_profiles_full(with_history()),
        "purchase_periods": lambda: facts.purchase_periods(with_measures()),
        "group_profiles": lambda: groups.group_profiles(with_measures()),
    }


def materialize_derived(m: Model, tables: TableSet, inputs: str) -> DataFrame:
    """Store the four derived tables of ``m`` and report their row counts.  A new
    run replaces them; a run stopped over the same ``inputs`` is carried on."""
    build(tables, inputs, derived_makers(m, tables))
    return tables.row_counts(DERIVED_ORDER)


def with_stored_derived(m: Model, tables: TableSet) -> Model:
    """``m`` with its derived tables read from ``tables`` instead of made again."""
    profiles = tables.read("customer_profiles")
    features = profiles.select("customer_id", "customer_average_check", "customer_frequency", "customer_inactive_period", "customer_churn_rate")
    s = m.with_tables()
    s._cache.update(
        {
            "receipt_groups": tables.read("receipt_groups"),
            "customer_profiles": profiles,
            "customer_features_full": features.join(tables.read("customer_terms"), "customer_id"),
            "group_profiles_full": tables.read("group_measures"),
        }
    )
    return s


# ------------------------------------------------------------ offers run

OFFER_COLUMNS = [
    "offer_type",
    "customer_id",
    "required_check_measure",
    "required_transactions_count",
    "group_name",
    "sku_name",
    "offer_discount_depth",
]


def _as_offer_rows(df: DataFrame, offer_type: str) -> DataFrame:
    types = {
        "required_check_measure": "double",
        "required_transactions_count": "int",
        "group_name": "string",
        "sku_name": "string",
        "offer_discount_depth": "double",
    }
    cols = [F.lit(offer_type).alias("offer_type"), F.col("customer_id")]
    for c, t in types.items():
        cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c))
    return df.select(*cols)


# Factor and limits (churn, discount share, margin share) of the average-check offers for each target method.
CHECK_TERMS = {1: (1.5, 4, 61, 25), 2: (1.15, 3, 70, 30)}


OFFER_KINDS = ["average_check", "visits", "cross_sell"]


def offers_run(
    m: Model,
    tables: TableSet,
    inputs: str,
    method: int = 1,
    period=("2021-02-05", "2022-04-21"),
    n: int = 100,
    check_terms=None,
    visits=("2022-09-01", "2022-09-30", 3),
    visit_limits=(1500, 99, 15),
    cross_sell=(3, 1500, 1, 150, 150),
    strict: bool = False,
) -> DataFrame:
    """Validate ``m``, store its derived tables, make the three offer kinds from
    them, store each and return their union.

    ``strict=True`` rejects the run when any load rule is broken; otherwise
    the validation summary is stored beside the offers for review.
    ``check_terms`` replaces the method's entry in ``CHECK_TERMS``.  A run that
    was stopped is carried on if ``inputs`` and all parameters are the same.
    """
    if method not in CHECK_TERMS:
        raise ValueError(f"unknown target method {method!r}; use 1 (period) or 2 (count)")
    if strict:
        quality.strict_load(m)
    ready: list[Model] = []

    def s() -> Model:
        if not ready:
            ready.append(with_stored_derived(m, tables))
        return ready[0]

    terms = check_terms or CHECK_TERMS[method]
    makers = {
        "validation": lambda: quality.validation_summary(m),
        **derived_makers(m, tables),
        "average_check": lambda: offers.average_check_offers(s(), method, period[0], period[1], n, *terms),
        "visits": lambda: offers.visit_offers(s(), *visits, *visit_limits),
        "cross_sell": lambda: offers.cross_sell_offers(s(), *cross_sell),
    }
    for kind in OFFER_KINDS:
        makers[kind] = lambda kind=kind, make=makers[kind]: _as_offer_rows(make(), kind)
    build(tables, f"{inputs} {(method, period, n, terms, visits, visit_limits, cross_sell)}", makers)
    return reduce(DataFrame.unionByName, [tables.read(kind) for kind in OFFER_KINDS]).select(OFFER_COLUMNS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_LINES_SCHEMA).parquet(f"{data_dir}/feed_lines.parquet")
