"""Customer segmentation: features over all receipts, percent-rank segments,
churn segments, store shares, the primary store and the customer profile.

Receipts reach a customer through ``cards``; receipts of unknown cards drop
out.  All receipts count, priced or not, with no cut-off at the analysis time.
Every per-customer step is an aggregate (map-side partial aggregation keeps a
customer with a huge share of receipts from landing whole in one task) or a
window over already aggregated rows (one row per store of a customer).  The
last-three-receipts window is a top-k filter, which Spark limits per partition
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exprs import days_between, label_by_rank, micros_between, safe_div
from tillsight.operators.facts import card_receipts
from tillsight.operators.ranking import approx_percent_rank, exact_percent_rank
from tillsight.session import stored
from tillsight.sources.tables import Model


def ntz_literal(value) -> F.Column:
    """A TIMESTAMP_NTZ literal from a Python datetime (no time zone applied)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def customer_features_full(m: Model) -> DataFrame:
    """Customer features plus the exact decimal average check used for ranking."""

    def build():
        t = ntz_literal(m.analysis_time)
        r = card_receipts(m)
        moment = F.col("transaction_datetime")
        agg = r.groupBy("customer_id").agg(
            F.avg("transaction_summ").alias("_avg_check_exact"),
            F.min(moment).alias("_first"),
            F.max(moment).alias("_last"),
            F.count_distinct(moment).alias("_distinct_times"),
        )
        freq = safe_div(days_between("_first", "_last"), F.col("_distinct_times").cast("double"))
        inactive = days_between(F.col("_last"), t)
        return agg.select(
            "customer_id",
            F.col("_avg_check_exact").cast("double").alias("customer_average_check"),
            freq.alias("customer_frequency"),
            inactive.alias("customer_inactive_period"),
            safe_div(inactive, freq).alias("customer_churn_rate"),
            "_avg_check_exact",
            F.col("_distinct_times"),
            micros_between("_first", "_last").alias("_span_micros"),
        )

    return m.memo("customer_features_full", build, store=True)


def customer_features(m: Model) -> DataFrame:
    """Per customer: average check, visit interval in days (smaller means more
    often), days inactive before the analysis time and churn rate (inactive /
    interval; NULL for a customer with one distinct receipt time)."""
    return customer_features_full(m).drop("_avg_check_exact", "_distinct_times", "_span_micros")


def check_segments(m: Model, approximate: bool = False) -> DataFrame:
    """Average-check label by percent rank among all customers, ascending with
    NULLs last: >= 0.9 High, >= 0.65 Medium, else Low."""
    f = customer_features_full(m).select("customer_id", "customer_average_check", "_avg_check_exact")
    if approximate:
        ranked = approx_percent_rank(f, "customer_average_check", "check_rank")
    else:
        ranked = exact_percent_rank(f, "_avg_check_exact", "check_rank")
    return ranked.select(
        "customer_id",
        "customer_average_check",
        "check_rank",
        label_by_rank("check_rank", "High", "Medium", "Low").alias("customer_average_check_segment"),
    )


def frequency_segments(m: Model, approximate: bool = False) -> DataFrame:
    """Visit-interval label by percent rank, longest intervals (and NULLs)
    first: >= 0.9 Often, >= 0.65 Occasionally, else Rarely."""
    f = customer_features_full(m).select("customer_id", "customer_frequency")
    rank = approx_percent_rank if approximate else exact_percent_rank
    ranked = rank(f, "customer_frequency", "frequency_rank", descending=True, nulls_first=True)
    return ranked.select(
        "customer_id",
        "customer_frequency",
        "frequency_rank",
        label_by_rank("frequency_rank", "Often", "Occasionally", "Rarely").alias(
            "customer_frequency_segment"
        ),
    )


def churn_label(rate) -> F.Column:
    r = F.col(rate) if isinstance(rate, str) else rate
    return (
        F.when(r < 0, F.lit(None).cast("string"))
        .when(r < 2, "Low")
        .when(r < 5, "Medium")
        .when(r >= 5, "High")
    )


def churn_segments(m: Model) -> DataFrame:
    """Churn label by fixed thresholds: [0, 2) Low, [2, 5) Medium, >= 5 High;
    NULL for a negative or NULL rate."""
    return customer_features(m).select(
        "customer_id",
        "customer_churn_rate",
        churn_label("customer_churn_rate").alias("customer_churn_segment"),
    )


def store_shares(m: Model) -> DataFrame:
    """Per customer and store: share of the customer's receipts, latest visit
    and the store's rank (share desc, latest visit desc with NULL first, store id)."""

    def build():
        r = card_receipts(m)
        per_store = r.groupBy("customer_id", "transaction_store_id").agg(
            F.count_distinct("transaction_id").alias("_n"),
            F.max("transaction_datetime").alias("last_visit"),
        )
        by_customer = Window.partitionBy("customer_id")
        ranked = Window.partitionBy("customer_id").orderBy(
            F.col("_n").desc(), F.col("last_visit").desc_nulls_first(), F.col("transaction_store_id").asc()
        )
        return per_store.select(
            "customer_id",
            "transaction_store_id",
            (F.col("_n") / F.sum("_n").over(by_customer)).alias("transaction_share"),
            "last_visit",
            F.row_number().over(ranked).alias("store_rank"),
        )

    return m.memo("store_shares", build)


def primary_store(m: Model) -> DataFrame:
    """Per customer: the store of the last three receipts (all, if fewer) when
    they share one store; otherwise the store ranked first by share."""

    def build():
        r = card_receipts(m)
        recent = Window.partitionBy("customer_id").orderBy(
            F.col("transaction_datetime").desc_nulls_first(), F.col("transaction_id").desc()
        )
        last3 = (
            r.select("customer_id", "transaction_store_id", F.row_number().over(recent).alias("_rn"))
            .filter(F.col("_rn") <= 3)
            .groupBy("customer_id")
            .agg(
                F.min("transaction_store_id").alias("_lo"),
                F.max("transaction_store_id").alias("_hi"),
            )
        )
        top = store_shares(m).filter(F.col("store_rank") == 1).select(
            "customer_id", F.col("transaction_store_id").alias("_top")
        )
        return last3.join(top, "customer_id", "left").select(
            "customer_id",
            F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
            .otherwise(F.col("_top"))
            .alias("customer_primary_store"),
        )

    return m.memo("primary_store", build)


def _segment_number() -> F.Column:
    c = F.when(F.col("customer_average_check_segment") == "Low", 0).when(
        F.col("customer_average_check_segment") == "Medium", 1
    ).when(F.col("customer_average_check_segment") == "High", 2)
    f = F.when(F.col("customer_frequency_segment") == "Rarely", 0).when(
        F.col("customer_frequency_segment") == "Occasionally", 1
    ).when(F.col("customer_frequency_segment") == "Often", 2)
    r = F.when(F.col("customer_churn_segment") == "Low", 0).when(
        F.col("customer_churn_segment") == "Medium", 1
    ).when(F.col("customer_churn_segment") == "High", 2)
    return (F.lit(9) * c + F.lit(3) * f + r + F.lit(1)).cast("int")


PROFILE_COLUMNS = [
    "customer_id",
    "customer_average_check",
    "customer_average_check_segment",
    "customer_frequency",
    "customer_frequency_segment",
    "customer_inactive_period",
    "customer_churn_rate",
    "customer_churn_segment",
    "customer_segment",
    "customer_primary_store",
]


def customer_profiles(m: Model) -> DataFrame:
    """The customer table: features, the three labels, the segment number
    9c + 3f + r + 1 (1-27; NULL when the churn label is NULL) and the
    primary store."""

    def build():
        f = customer_features(m)
        checks = check_segments(m).select("customer_id", "customer_average_check_segment")
        freqs = frequency_segments(m).select("customer_id", "customer_frequency_segment")
        joined = (
            f.join(checks, "customer_id", "left")
            .join(freqs, "customer_id", "left")
            .join(primary_store(m), "customer_id", "left")
            .withColumn("customer_churn_segment", churn_label("customer_churn_rate"))
        )
        return joined.withColumn("customer_segment", _segment_number()).select(PROFILE_COLUMNS)

    return m.memo("customer_profiles", build, store=True)


def segments_at(m: Model, times: list[dt.datetime]) -> DataFrame:
    """The customer segments as they were at each of ``times``: snapshot (its
    place in ``times``, which must rise), customer_id and customer_segment.

    A snapshot covers the receipts before its time, which is also its analysis
    time; receipts without a time are in none.  Receipts are read once: they are
    summed up by the first snapshot that has them, and sums are carried on to the
    later ones."""
    moment = F.col("transaction_datetime")
    first = F.size(F.filter(F.array(*[ntz_literal(t) for t in times]), lambda t: t <= moment))
    parts = card_receipts(m).filter(moment < ntz_literal(times[-1])).groupBy("customer_id", first.alias("_first")).agg(
        F.sum("transaction_summ").alias("_sum"),
        F.count("transaction_summ").alias("_n"),
        F.min(moment).alias("_from"),
        F.max(moment).alias("_to"),
        F.count_distinct(moment).alias("_times"),
    )
    later = parts.withColumn("snapshot", F.explode(F.sequence("_first", F.lit(len(times) - 1))))
    total = later.groupBy("customer_id", "snapshot").agg(
        F.try_divide(F.sum("_sum"), F.sum("_n").cast("decimal(20,0)")).cast("decimal(28,14)").alias("_check"),
        F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum("_times").cast("double").alias("_times"),
    )
    at = F.get(F.array(*[ntz_literal(t) for t in times]), F.col("snapshot"))
    features = total.withColumn("_interval", safe_div(days_between("_from", "_to"), F.col("_times"))).select(
        "snapshot", "customer_id", "_check", "_interval", churn_label(safe_div(days_between(F.col("_to"), at), F.col("_interval"))).alias("customer_churn_segment")
    )
    features = stored(features)
    ranked = exact_percent_rank(features, "_check", "_check_rank", within="snapshot")
    ranked = exact_percent_rank(ranked, "_interval", "_interval_rank", descending=True, nulls_first=True, within="snapshot")
    labelled = ranked.withColumns(
        {
            "customer_average_check_segment": label_by_rank("_check_rank", "High", "Medium", "Low"),
            "customer_frequency_segment": label_by_rank("_interval_rank", "Often", "Occasionally", "Rarely"),
        }
    )
    return labelled.select("snapshot", "customer_id", _segment_number().alias("customer_segment"))


def segment_migration(m: Model, months: int = 12) -> DataFrame:
    """How many customers moved from one segment to another in each of the last
    ``months`` months.  Snapshots are taken at the start of each month; segment 0
    is that of customers without an earlier receipt."""
    last = m.analysis_time.year * 12 + m.analysis_time.month - 1
    starts = [dt.datetime(n // 12, n % 12 + 1, 1) for n in range(last - months, last + 1)]
    before = Window.partitionBy("customer_id").orderBy("snapshot")
    known = F.lag("snapshot").over(before).isNotNull()  # whoever is in a snapshot is in all later ones
    moved = segments_at(m, starts).select(
        "snapshot", F.when(known, F.lag("customer_segment").over(before)).otherwise(0).alias("from_segment"), F.col("customer_segment").alias("to_segment")
    )
    month = F.get(F.array(*[F.lit(t.date()) for t in starts]), F.col("snapshot"))
    counted = moved.filter("snapshot > 0").groupBy("snapshot", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customer_count"))
    return counted.select(month.alias("snapshot_month"), "from_segment", "to_segment", "customer_count")


def segment_summary(m: Model) -> DataFrame:
    """Size and value of each segment, NULL segment included."""
    return customer_profiles(m).groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("customer_average_check").alias("mean_average_check"),
        F.avg("customer_churn_rate").alias("mean_churn_rate"),
    )


def store_customer_segments(m: Model) -> DataFrame:
    """Customers per primary store and label combination."""
    return customer_profiles(m).groupBy(
        "customer_primary_store",
        "customer_average_check_segment",
        "customer_frequency_segment",
        "customer_churn_segment",
    ).agg(F.count(F.lit(1)).alias("customer_count"))


# DuckDB statements stating what the customer queries return.
CARD_RECEIPTS_SQL = """
SELECT c.customer_id, r.* FROM receipts r JOIN cards c ON c.customer_card_id = r.customer_card_id
"""

CUSTOMER_FEATURES_SQL = f"""
WITH r AS ({CARD_RECEIPTS_SQL}),
a AS (
  SELECT customer_id, avg(transaction_summ)::DOUBLE AS customer_average_check,
         (epoch_us(max(transaction_datetime)) - epoch_us(min(transaction_datetime))) / 86400e6
             / nullif(count(DISTINCT transaction_datetime), 0) AS customer_frequency,
         (epoch_us((SELECT analysis_formation FROM as_of)) - epoch_us(max(transaction_datetime))) / 86400e6
             AS customer_inactive_period
  FROM r GROUP BY customer_id)
SELECT customer_id, customer_average_check, customer_frequency, customer_inactive_period,
       customer_inactive_period / nullif(customer_frequency, 0) AS customer_churn_rate
FROM a
"""

CHECK_SEGMENTS_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
k AS (SELECT customer_id, customer_average_check,
             CASE WHEN count(*) OVER () = 1 THEN 0.0
                  ELSE percent_rank() OVER (ORDER BY customer_average_check ASC NULLS LAST) END AS check_rank
      FROM f)
SELECT customer_id, customer_average_check, check_rank,
       CASE WHEN check_rank >= 0.9 THEN 'High' WHEN check_rank >= 0.65 THEN 'Medium' ELSE 'Low' END
           AS customer_average_check_segment
FROM k
"""

FREQUENCY_SEGMENTS_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
k AS (SELECT customer_id, customer_frequency,
             CASE WHEN count(*) OVER () = 1 THEN 0.0
                  ELSE percent_rank() OVER (ORDER BY customer_frequency DESC NULLS FIRST) END AS frequency_rank
      FROM f)
SELECT customer_id, customer_frequency, frequency_rank,
       CASE WHEN frequency_rank >= 0.9 THEN 'Often' WHEN frequency_rank >= 0.65 THEN 'Occasionally'
            ELSE 'Rarely' END AS customer_frequency_segment
FROM k
"""

CHURN_SEGMENTS_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL})
SELECT customer_id, customer_churn_rate,
       CASE WHEN customer_churn_rate < 0 THEN NULL WHEN customer_churn_rate < 2 THEN 'Low'
            WHEN customer_churn_rate < 5 THEN 'Medium' WHEN customer_churn_rate >= 5 THEN 'High' END
           AS customer_churn_segment
FROM f
"""

STORE_SHARES_SQL = f"""
WITH r AS ({CARD_RECEIPTS_SQL}),
s AS (SELECT customer_id, transaction_store_id, count(DISTINCT transaction_id) AS n,
             max(transaction_datetime) AS last_visit
      FROM r GROUP BY customer_id, transaction_store_id)
SELECT customer_id, transaction_store_id, n / sum(n) OVER (PARTITION BY customer_id) AS transaction_share,
       last_visit,
       CAST(row_number() OVER (PARTITION BY customer_id
            ORDER BY n DESC, last_visit DESC NULLS FIRST, transaction_store_id ASC) AS INTEGER) AS store_rank
FROM s
"""

PRIMARY_STORE_SQL = f"""
WITH r AS ({CARD_RECEIPTS_SQL}),
ranked AS (SELECT customer_id, transaction_store_id,
                  row_number() OVER (PARTITION BY customer_id
                       ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC) AS rn
           FROM r),
last3 AS (SELECT customer_id, min(transaction_store_id) lo, max(transaction_store_id) hi
          FROM ranked WHERE rn <= 3 GROUP BY customer_id),
shares AS ({STORE_SHARES_SQL})
SELECT l.customer_id, CASE WHEN lo = hi THEN lo ELSE s.transaction_store_id END AS customer_primary_store
FROM last3 l LEFT JOIN shares s ON s.customer_id = l.customer_id AND s.store_rank = 1
"""

CUSTOMER_PROFILES_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
cs AS ({CHECK_SEGMENTS_SQL}),
fs AS ({FREQUENCY_SEGMENTS_SQL}),
ps AS ({PRIMARY_STORE_SQL}),
j AS (
  SELECT f.*, cs.customer_average_check_segment, fs.customer_frequency_segment,
         CASE WHEN f.customer_churn_rate < 0 THEN NULL WHEN f.customer_churn_rate < 2 THEN 'Low'
              WHEN f.customer_churn_rate < 5 THEN 'Medium' WHEN f.customer_churn_rate >= 5 THEN 'High' END
             AS customer_churn_segment,
         ps.customer_primary_store
  FROM f JOIN cs USING (customer_id) JOIN fs USING (customer_id) LEFT JOIN ps USING (customer_id))
SELECT customer_id, customer_average_check, customer_average_check_segment, customer_frequency,
       customer_frequency_segment, customer_inactive_period, customer_churn_rate, customer_churn_segment,
       CAST(9 * CASE customer_average_check_segment WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END
            + 3 * CASE customer_frequency_segment WHEN 'Rarely' THEN 0 WHEN 'Occasionally' THEN 1 ELSE 2 END
            + CASE customer_churn_segment WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END
            + 1 AS INTEGER) AS customer_segment,
       customer_primary_store
FROM j
"""

SEGMENT_SUMMARY_SQL = f"""
WITH p AS ({CUSTOMER_PROFILES_SQL})
SELECT customer_segment, count(*) AS customer_count, avg(customer_average_check) AS mean_average_check,
       avg(customer_churn_rate) AS mean_churn_rate
FROM p GROUP BY customer_segment
"""

STORE_CUSTOMER_SEGMENTS_SQL = f"""
WITH p AS ({CUSTOMER_PROFILES_SQL})
SELECT customer_primary_store, customer_average_check_segment, customer_frequency_segment,
       customer_churn_segment, count(*) AS customer_count
FROM p GROUP BY ALL
"""
