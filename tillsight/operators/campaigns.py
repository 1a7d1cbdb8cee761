"""Campaigns across offer kinds: groups a customer hasn't tried yet, and one final
offer per customer with a control group to measure the campaign against."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators import offers
from tillsight.operators.customers import PRIMARY_STORE_SQL, customer_profiles, primary_store
from tillsight.operators.facts import PURCHASE_PERIODS_SQL, purchase_periods
from tillsight.operators.groups import group_profiles_full
from tillsight.session import stored
from tillsight.sources.tables import Model

# A task holds the likeness of some groups to all others, in so many cells, and the lists of some customers, with so many groups.
CELLS = 8_000_000
LISTED = 2_000_000


def likeness_scores(lists: DataFrame, n_groups: int) -> DataFrame:
    """Per customer at least the ``n_groups`` best of the groups they never bought:
    customer_id, group_id and the score in ``billionths``, rounded half up.

    ``lists`` has a row per customer with the ``groups`` they bought, in order.
    Customers times groups are far more than either, so these scores never become
    rows: groups are dealt into tiles and customers into slices, and a task scores
    one slice on one tile and keeps the best."""
    sizes = lists.select(F.explode("groups").alias("group_id")).groupBy("group_id").agg(F.count(F.lit(1)).alias("buyers")).orderBy("group_id").toArrow()
    names, buyers = (sizes[c].to_numpy() for c in ("group_id", "buyers"))
    width = max(1, CELLS // max(1, len(names)))
    tiles, slices = max(1, math.ceil(len(names) / width)), max(1, math.ceil(int(buyers.sum()) / LISTED))

    def listed(part: pa.Table) -> list[np.ndarray]:
        """The groups of each customer, by their places in ``names``."""
        column = part["groups"].combine_chunks()
        return np.split(np.searchsorted(names, column.flatten().to_numpy()), np.cumsum(column.value_lengths().to_numpy())[:-1])

    def count(part: pa.Table) -> pa.Table:
        first = part["tile"][0].as_py() * width
        both = np.zeros((min(width, len(names) - first), len(names)), np.int32)
        for groups in listed(part):
            here = groups[slice(*np.searchsorted(groups, (first, first + width)))]
            both[np.ix_(here - first, groups)] += 1
        return pa.table({"place": pa.array(range(first, first + len(both)), pa.int32()), "both": pa.array([row.tobytes() for row in both], pa.binary())})

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row, np.int32) for row in part["both"].to_pylist())
        return pa.table({"place": part["place"][:1], "both": pa.array([total.tobytes()], pa.binary())})

    def score(customers: pa.Table, counts: pa.Table) -> pa.Table:
        places = counts["place"].to_numpy()
        both = np.stack([np.frombuffer(row, np.int32) for row in counts["both"].to_pylist()], axis=1)
        alike = both / np.sqrt(buyers[:, None] * buyers[places])
        kept = []
        for groups in listed(customers) if customers.num_rows else ():
            mean = np.floor(alike[groups].sum(axis=0) / len(groups) * 1e9 + 0.5).astype(np.int64)
            mean[np.isin(places, groups)] = 0
            order = mean << 32 | len(names) - places  # ties go to the smaller group
            best = np.argpartition(order, -n_groups)[-n_groups:] if n_groups < len(order) else np.arange(len(order))
            best = best[mean[best] > 0]
            kept.append((names[places[best]], mean[best]))
        owner = np.repeat(customers["customer_id"].to_numpy(), np.array([len(found) for found, _ in kept], np.int64))
        group, mean = (np.concatenate([np.empty(0, np.int64), *column]) for column in (zip(*kept) if kept else ((), ())))
        return pa.table({"customer_id": owner, "group_id": group, "billionths": mean})

    dealt = lists.select("*", F.pmod(F.xxhash64("customer_id"), F.lit(slices)).cast("int").alias("slice"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"))
    counted = dealt.groupBy("tile", "slice").applyInArrow(count, "place int, both binary").groupBy("place").applyInArrow(add, "place int, both binary")
    spread = counted.select("*", F.floor(F.col("place") / width).cast("int").alias("tile"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    return dealt.groupBy("tile", "slice").cogroup(spread.groupBy("tile", "slice")).applyInArrow(score, "customer_id long, group_id long, billionths long")


def new_group_offers(m: Model, n_groups: int = 3) -> DataFrame:
    """Per customer: the ``n_groups`` groups they never bought that are most like
    those they did, with the SKU of the highest price margin at their primary store.

    Two groups are alike if the same customers buy them (cosine of their buyers).
    The score is the mean likeness to all groups the customer bought."""
    bought = purchase_periods(m).filter("customer_id is not null").select("customer_id", "group_id")
    lists = stored(bought.groupBy("customer_id").agg(F.array_sort(F.collect_list("group_id")).alias("groups")))
    scored = likeness_scores(lists, n_groups).select("customer_id", "group_id", F.round(F.col("billionths") / 1e9, 9).alias("score"))
    best_first = Window.partitionBy("customer_id").orderBy(F.desc("score"), "group_id")
    kept = scored.withColumn("group_rank", F.row_number().over(best_first)).filter(F.col("group_rank") <= n_groups)
    shelf = offers.priced_catalog(m).groupBy(F.col("transaction_store_id").alias("customer_primary_store"), "group_id").agg(F.max(F.struct("margin", "sku_id")).alias("_best"))
    return (
        kept.join(primary_store(m).select("customer_id", "customer_primary_store"), "customer_id", "left")
        .join(shelf, ["customer_primary_store", "group_id"], "left")
        .select("customer_id", "group_id", "group_rank", "score", F.col("_best.sku_id").alias("sku_id"))
    )


def draw_share(rows: DataFrame, group: str, key: str, share: float, seed: int, name: str) -> DataFrame:
    """Mark exactly ``share`` of each group's rows (rounded half up), drawn at random,
    in the boolean column ``name``.  Keys must be unique.

    Rows are ordered by a hash of key and seed.  Hashes are dealt into slots, and only
    the counts of slots are added up, so a large group is never sorted in one task."""
    drawn = rows.withColumn("_hash", F.xxhash64(key, F.lit(seed))).withColumn("_slot", F.shiftrightunsigned("_hash", 52)).withColumn("_group", F.struct(group))
    slots = drawn.groupBy("_group", "_slot").agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("_group")
    upto = whole.orderBy("_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quota = F.round(F.sum("_rows").over(whole) * F.lit(Decimal(str(share))), 0)
    left = slots.select("_group", "_slot", (quota - F.sum("_rows").over(upto) + F.col("_rows")).alias("_left"))
    place = F.row_number().over(Window.partitionBy("_group", "_slot").orderBy("_hash", key))
    return drawn.withColumn("_place", place).join(left, ["_group", "_slot"]).select(*rows.columns, (F.col("_place") <= F.col("_left")).alias(name))


def campaign_list(m: Model, order=("cross_sell", "average_check", "visits"), control_share: float = 0.1, seed: int = 1) -> DataFrame:
    """One offer per customer: that of the first kind in ``order`` they have, so that
    discounts don't stack, and whether they are in the control group.

    Offers without a depth and visit offers without a target don't count.  Of several
    cross-sell offers the smallest SKU is taken.  The control group holds the same
    share of every customer segment; another seed draws another one."""
    m.keep(group_profiles_full)
    kinds = {
        "average_check": lambda: offers.average_check_offers(m, 1, "2021-02-05", "2022-04-21", 100, 1.5, 4, 61, 25),
        "visits": lambda: offers.visit_offers(m).filter("required_transactions_count is not null"),
        "cross_sell": lambda: offers.cross_sell_offers(m),
    }
    columns = {"required_check_measure": "double", "required_transactions_count": "int", "group_name": "string", "sku_name": "string", "offer_discount_depth": "double"}
    found = []
    for place, kind in enumerate(order):
        made = kinds[kind]().filter("offer_discount_depth is not null")
        have = {name: F.col(name) if name in made.columns else F.lit(None) for name in ["sku_id", *columns]}
        typed = [have[name].cast(type_).alias(name) for name, type_ in columns.items()]
        found.append(made.select("customer_id", F.struct(F.lit(place).alias("place"), have["sku_id"].cast("long").alias("sku_id"), F.lit(kind).alias("offer_type"), *typed).alias("_offer")))
    chosen = reduce(DataFrame.union, found).groupBy("customer_id").agg(F.min("_offer").alias("_offer"))
    listed = chosen.join(customer_profiles(m).select("customer_id", "customer_segment"), "customer_id", "left").select(
        "customer_id", "customer_segment", "_offer.offer_type", *[f"_offer.{name}" for name in columns]
    )
    return draw_share(stored(listed), "customer_segment", "customer_id", control_share, seed, "in_control")


# What the suggestions of new groups are, as a DuckDB statement.
NEW_GROUP_OFFERS_SQL = f"""
WITH bought AS (SELECT customer_id, group_id FROM ({PURCHASE_PERIODS_SQL}) WHERE customer_id IS NOT NULL),
sizes AS (SELECT group_id, count(*) AS n FROM bought GROUP BY 1),
alike AS (
  SELECT a.group_id, b.group_id AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS likeness
  FROM bought a JOIN bought b USING (customer_id) JOIN sizes x ON x.group_id = a.group_id JOIN sizes y ON y.group_id = b.group_id
  GROUP BY 1, 2
),
scored AS (
  SELECT b.customer_id, g.group_id, round(sum(coalesce(likeness, 0)) / count(*), 9) AS score
  FROM bought b CROSS JOIN sizes g LEFT JOIN alike ON alike.group_id = b.group_id AND alike.other = g.group_id
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.group_id = g.group_id)
  GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, group_id) AS group_rank FROM scored WHERE score > 0),
shelf AS (
  SELECT s.transaction_store_id, p.group_id, s.sku_id FROM store_prices s JOIN products p USING (sku_id)
  WHERE s.sku_retail_price IS NOT NULL AND s.sku_purchase_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.transaction_store_id, p.group_id ORDER BY s.sku_retail_price - s.sku_purchase_price DESC, s.sku_id DESC) = 1
)
SELECT r.customer_id, r.group_id, r.group_rank, r.score, shelf.sku_id
FROM ranked r LEFT JOIN ({PRIMARY_STORE_SQL}) h USING (customer_id)
LEFT JOIN shelf ON shelf.transaction_store_id = h.customer_primary_store AND shelf.group_id = r.group_id
WHERE group_rank <= 3
"""
