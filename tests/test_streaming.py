"""Streams fed in several micro-batches, stopped and restarted from their
checkpoints, end with the batch results."""

import tempfile

import pytest
from pyspark.sql import functions as F

from row_helpers import sf_dir
from tillsight.operators import customers, reports
from tillsight.plans import refresh
from tillsight.sources.tables import FEED_LINES_SCHEMA, SCHEMAS, load_model
from tillsight.streaming import streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _approx_rows(df, digits=6):
    return sorted(
        (tuple(round(x, digits) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr
    )


@pytest.fixture(scope="module")
def m(spark):
    return load_model(spark, sf_dir("sf0.001"))


def _two_phase(spark, table, key, schema, run):
    """Write the first half of ``table`` (by ``key``) as two files, run the
    stream, append the second half as two more files, run it again from the
    same checkpoint and return the final result."""
    src = tempfile.mkdtemp(prefix="tillsight-src-")
    out = tempfile.mkdtemp(prefix="tillsight-out-")
    mid = table.agg(F.percentile_approx(key, 0.5)).collect()[0][0]
    table.filter(F.col(key) <= mid).repartitionByRange(2, key).write.mode("append").parquet(src)
    run(streams.read_stream(spark, src, schema), out)
    table.filter(F.col(key) > mid).repartitionByRange(2, key).write.mode("append").parquet(src)
    return run(streams.read_stream(spark, src, schema), out)


def test_store_daily_revenue_stream(spark, m):
    def run(stream, out):
        return streams.store_daily_revenue_stream(stream, m.cards, out, f"{out}/_ckpt")

    got = _two_phase(spark, m.receipts, "transaction_id", SCHEMAS["receipts"], run)
    assert _rows(got.select(*reports.store_daily_revenue(m).columns)) == _rows(reports.store_daily_revenue(m))


def test_customer_features_stream(spark, m):
    def run(stream, out):
        return streams.customer_features_stream(stream, m.cards, m.analysis_time, out, f"{out}/_ckpt")

    got = _two_phase(spark, m.receipts, "transaction_id", SCHEMAS["receipts"], run)
    want = customers.customer_features(m)
    assert _approx_rows(got.select(*want.columns)) == _approx_rows(want)


def test_group_monthly_sales_stream(spark, m):
    def run(stream, out):
        return streams.group_monthly_sales_stream(
            stream, m.receipts, m.cards, m.products, m.store_prices, out, f"{out}/_ckpt"
        )

    got = _two_phase(spark, m.receipt_lines, "transaction_id", SCHEMAS["receipt_lines"], run)
    want = reports.group_monthly_sales(m)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_feed_load_stream(spark, m):
    feed = refresh.read_feed(spark, sf_dir("sf0.001"))

    def run(stream, out):
        return streams.feed_load_stream(stream, m.receipts, out, f"{out}/_ckpt")

    got = _two_phase(spark, feed, "line_id", FEED_LINES_SCHEMA, run)
    assert _rows(got) == _rows(refresh.merged_receipts(m, feed))
