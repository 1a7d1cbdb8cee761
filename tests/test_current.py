"""Current tables: deliveries, restarts and changed inputs."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from row_helpers import sf_dir
from test_refresh import new_tables, stop_after
from tillsight.plans import current, jobs, refresh
from tillsight.plans.lasting import TableSet
from tillsight.sources import feed as feeds
from tillsight.sources.tables import load_model


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def given(spark):
    m, feed = load_model(spark, sf_dir("odd")), refresh.read_feed(spark, sf_dir("odd")).cache()
    people, cards = refresh.merged_people(m, feed)
    lines = feeds.parse_feed_receipt_lines(feed).select(m.receipt_lines.columns)
    frames = {"receipts": refresh.merged_receipts(m, feed), "people": people, "cards": cards, "receipt_lines": m.receipt_lines.unionByName(lines), "products": m.products}
    return m, feed, {name: rows(df) for name, df in frames.items()}


def assert_whole(tables, feed, want):
    m = current.current_model(tables.spark, tables.folder)
    for name, expected in want.items():
        assert rows(m.table(name)) == expected, name
    assert rows(tables.read("quarantine")) == rows(feeds.feed_quarantine(feed))
    assert tables.read("applied_batches").count() == feed.select("batch_id").distinct().count()


def test_a_job_stopped_anywhere_goes_on_at_the_first_batch_not_applied(spark, given, monkeypatch):
    m, feed, want = given
    batches = feed.select("batch_id").distinct().count()
    tables = new_tables(spark)
    for writes in (4, 13, 10):
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            stop_after(patched, writes)
            current.update_current(m, feed, TableSet(spark, tables.folder), "a", at_once=1)
    stopped = TableSet(spark, tables.folder)
    assert not stopped.finished and 0 < stopped.read("applied_batches").count() < batches
    assert_whole(current.update_current(m, feed, stopped, "a"), feed, want)
    number = stopped.number
    assert current.update_current(m, feed, TableSet(spark, tables.folder), "a").number == number, "nothing is left to apply"


def test_later_batches_give_the_same_tables(spark, given, monkeypatch):
    m, feed, want = given
    ids = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())
    middle, tables = ids[len(ids) // 2], new_tables(spark)
    current.update_current(m, feed.filter(F.col("batch_id") < middle), tables, "a")
    monkeypatch.setattr(current, "MOST_FOLDERS", 2)
    assert_whole(current.update_current(m, feed, tables, "a", at_once=2), feed, want)


def test_changed_inputs_are_loaded_anew(spark, given):
    m, feed, want = given
    ids = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())
    tables = new_tables(spark)
    changed = feed.withColumn("line", F.when(F.col("batch_id") == ids[0], "changed").otherwise(F.col("line")))
    current.update_current(m.with_tables(people=m.people.limit(1)), feed.filter(F.col("batch_id") != ids[0]), tables, "a")
    assert_whole(current.update_current(m, feed, tables, "b"), feed, want)
    current.update_current(m, changed, tables, "b")
    assert_whole(current.update_current(m, feed, tables, "b"), feed, want)


def test_without_deliveries_the_given_tables_are_current(spark, given):
    m, feed, _ = given
    tables = current.update_current(m, feed.limit(0), new_tables(spark), "a")
    assert rows(current.current_model(spark, tables.folder).receipts) == rows(m.receipts)


def test_nightly_offers_are_those_of_the_merged_tables(spark):
    data = sf_dir("sf0.001")
    m, feed = load_model(spark, data), refresh.read_feed(spark, data)
    people, cards = refresh.merged_people(m, feed)
    lines = m.receipt_lines.unionByName(feeds.parse_feed_receipt_lines(feed).select(m.receipt_lines.columns))
    merged = m.with_tables(people=people, cards=cards, receipts=refresh.merged_receipts(m, feed), receipt_lines=lines)
    assert rows(jobs.nightly_offers(spark, data)) == rows(refresh.offers_run(merged, new_tables(spark), "a"))
