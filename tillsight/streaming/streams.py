"""Continuous versions of the store revenue, customer feature, monthly group
sales and delivery load jobs, as Structured Streaming queries.

Sources are folders of Parquet files read as streams (file order, any
micro-batch size).  Running aggregates live in Spark's checkpointed state
store (update mode, no watermark: receipts may arrive months late and none
may be dropped).  Where a result needs a distinct count, the state is kept at
the grain that makes the count exact (store-day-customer, customer-time) and
the result rows of the keys a micro-batch touched are recomputed from it.
Every sink is an epoch-versioned upsert table (see ``sinks``), so a stream
stopped and restarted from its checkpoint ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.exprs import days_between, month_start, safe_div
from tillsight.sources import feed as feeds
from tillsight.sources.tables import SCHEMAS, SUM_MONEY, difference
from tillsight.streaming import sinks


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stored table as a stream: one Parquet file or a folder of them."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark takes a plain path of a stream for a folder; a pattern matches either.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(agg: DataFrame, sink, checkpoint_dir: str, output_mode: str = "update") -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        agg.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _persisted(fn):
    """Run a sink with its micro-batch kept, so reading it twice does not
    recompute the stateful step."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, epoch_id)
        finally:
            batch.unpersist()

    return sink


# ------------------------------------------------------------ store revenue

DAY_KEYS = ["transaction_store_id", "sale_date"]


def store_daily_revenue_stream(receipts_stream: DataFrame, cards: DataFrame, out_dir: str, checkpoint_dir: str):
    """Keep per-store daily receipts, distinct card customers and revenue
    current as receipts arrive.  Returns the result table after the stream
    has consumed what is available."""
    spark = receipts_stream.sparkSession
    rows = receipts_stream.filter(F.col("transaction_datetime").isNotNull()).join(
        cards.select("customer_card_id", "customer_id"), "customer_card_id", "left"
    )
    by_customer = rows.groupBy(
        "transaction_store_id", F.to_date("transaction_datetime").alias("sale_date"), "customer_id"
    ).agg(F.count(F.lit(1)).alias("receipt_count"), F.sum("transaction_summ").alias("revenue"))
    fine_keys = DAY_KEYS + ["customer_id"]

    def sink(batch: DataFrame, epoch_id: int) -> None:
        fine = sinks.upsert(spark, f"{out_dir}/store_day_customers", batch, fine_keys, epoch_id)
        keys = sinks.touched(batch, DAY_KEYS)
        fresh = sinks.with_keys_in(fine, keys, DAY_KEYS).groupBy(*DAY_KEYS).agg(
            F.sum("receipt_count").cast("long").alias("receipt_count"),
            F.count("customer_id").alias("customer_count"),
            F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        )
        sinks.upsert(spark, f"{out_dir}/store_daily_revenue", fresh, DAY_KEYS, epoch_id)

    _run(by_customer, _persisted(sink), checkpoint_dir)
    return sinks.read_latest(spark, f"{out_dir}/store_daily_revenue")


# ------------------------------------------------------------ customer features


def customer_features_stream(receipts_stream: DataFrame, cards: DataFrame, analysis_time, out_dir: str,
                             checkpoint_dir: str):
    """Keep customer features current as receipts arrive, including the
    distinct receipt times behind the visit interval and receipts dated
    before ones already seen."""
    spark = receipts_stream.sparkSession
    t = F.lit(analysis_time.isoformat(sep=" ")).cast("timestamp_ntz")
    rows = receipts_stream.join(cards.select("customer_card_id", "customer_id"), "customer_card_id")
    by_time = rows.groupBy("customer_id", "transaction_datetime").agg(
        F.sum("transaction_summ").alias("summ"), F.count("transaction_summ").alias("summ_count")
    )
    fine_keys = ["customer_id", "transaction_datetime"]

    def sink(batch: DataFrame, epoch_id: int) -> None:
        fine = sinks.upsert(spark, f"{out_dir}/customer_times", batch, fine_keys, epoch_id)
        keys = sinks.touched(batch, ["customer_id"])
        dt = F.col("transaction_datetime")
        agg = sinks.with_keys_in(fine, keys, ["customer_id"]).groupBy("customer_id").agg(
            F.sum("summ").alias("_s"),
            F.sum("summ_count").alias("_n"),
            F.min(dt).alias("_first"),
            F.max(dt).alias("_last"),
            F.count(dt).alias("_times"),
        )
        freq = safe_div(days_between("_first", "_last"), F.col("_times").cast("double"))
        inactive = days_between(F.col("_last"), t)
        fresh = agg.select(
            "customer_id",
            safe_div(F.col("_s").cast("double"), F.col("_n").cast("double")).alias("customer_average_check"),
            freq.alias("customer_frequency"),
            inactive.alias("customer_inactive_period"),
            safe_div(inactive, freq).alias("customer_churn_rate"),
        )
        sinks.upsert(spark, f"{out_dir}/customer_features", fresh, ["customer_id"], epoch_id)

    _run(by_time, _persisted(sink), checkpoint_dir)
    return sinks.read_latest(spark, f"{out_dir}/customer_features")


# ------------------------------------------------------------ group monthly sales

MONTH_KEYS = ["group_id", "sale_month"]


def group_monthly_sales_stream(lines_stream: DataFrame, receipts: DataFrame, cards: DataFrame, products: DataFrame,
                               store_prices: DataFrame, out_dir: str, checkpoint_dir: str):
    """Keep monthly group sales over priced lines current as receipt lines
    arrive; repeated lines count each time they arrive."""
    spark = lines_stream.sparkSession
    owned = receipts.join(cards.select("customer_card_id"), "customer_card_id").select(
        "transaction_id", "transaction_datetime", "transaction_store_id"
    )
    priced = (
        lines_stream.join(owned, "transaction_id")
        .join(products.select("sku_id", "group_id"), "sku_id")
        .join(store_prices.select("transaction_store_id", "sku_id", "sku_purchase_price"),
              ["transaction_store_id", "sku_id"])
        .filter(F.col("transaction_datetime").isNotNull())
    )
    agg = priced.groupBy("group_id", month_start("transaction_datetime").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sku_summ").alias("_list"),
        F.sum("sku_summ_paid").alias("_paid"),
        F.sum(F.col("sku_purchase_price") * F.col("sku_amount")).alias("_cost"),
    )

    def sink(batch: DataFrame, epoch_id: int) -> None:
        cost = F.round(F.col("_cost"), 10).cast(SUM_MONEY)
        paid = F.col("_paid").cast(SUM_MONEY)
        fresh = batch.select(
            *MONTH_KEYS,
            "line_count",
            F.col("_list").cast(SUM_MONEY).alias("list_amount"),
            paid.alias("paid_amount"),
            cost.alias("cost"),
            difference(paid, cost).alias("margin"),
        )
        sinks.upsert(spark, f"{out_dir}/group_monthly_sales", fresh, MONTH_KEYS, epoch_id)

    _run(agg, sink, checkpoint_dir)
    return sinks.read_latest(spark, f"{out_dir}/group_monthly_sales")


# ------------------------------------------------------------ delivery load

RECEIPT_COLUMNS = [f.name for f in SCHEMAS["receipts"].fields]


def feed_load_stream(feed_stream: DataFrame, stored_receipts: DataFrame, out_dir: str, checkpoint_dir: str):
    """Parse delivered lines as they arrive: quarantine rejected lines, append
    accepted receipt lines, and keep the latest delivered version of each
    transaction (highest batch, then line, whatever the arrival order).
    Returns the current receipts table: stored receipts upserted with it."""
    spark = feed_stream.sparkSession
    order_cols = ["batch_id", "line_no"]

    def sink(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_epoch_part(feeds.feed_quarantine(batch), f"{out_dir}/quarantine", epoch_id)
        sinks.write_epoch_part(feeds.parse_feed_receipt_lines(batch), f"{out_dir}/receipt_lines", epoch_id)
        accepted = feeds.checked_lines(batch, "transactions").filter(F.col("reason").isNull()).select(
            *RECEIPT_COLUMNS, *order_cols
        )
        prev = sinks.read_latest(spark, f"{out_dir}/delivered_receipts", before=epoch_id)
        candidates = accepted if prev is None else prev.unionByName(accepted)
        best = candidates.groupBy("transaction_id").agg(
            F.max(F.struct(*order_cols, *[c for c in RECEIPT_COLUMNS if c != "transaction_id"])).alias("_w")
        )
        winners = best.select(
            "transaction_id",
            *[F.col(f"_w.{c}").alias(c) for c in RECEIPT_COLUMNS if c != "transaction_id"],
            *[F.col(f"_w.{c}").alias(c) for c in order_cols],
        )
        sinks.write_version(spark, f"{out_dir}/delivered_receipts", winners, epoch_id)

    _run(feed_stream, _persisted(sink), checkpoint_dir, output_mode="append")
    delivered = sinks.read_latest(spark, f"{out_dir}/delivered_receipts")
    if delivered is None:
        return stored_receipts
    return feeds.upsert(stored_receipts, delivered.select(RECEIPT_COLUMNS), "transaction_id")

