"""Derived-table materialization and the offers run."""

import tempfile

import pytest
from pyspark.sql import functions as F

from row_helpers import sf_dir
from tillsight.operators import customers, facts, groups, offers
from tillsight.plans import jobs, refresh
from tillsight.plans.lasting import TableSet, build
from tillsight.sources.tables import load_model


def _rows(df):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


def new_tables(spark):
    return TableSet(spark, tempfile.mkdtemp(prefix="tillsight-tables-"))


def stop_after(monkeypatch, writes):
    """Make the job fail at its next write after ``writes`` ones."""
    left, write = [writes], TableSet.write

    def counted(self, table, rows):
        if not left[0]:
            raise InterruptedError(table)
        left[0] -= 1
        return write(self, table, rows)

    monkeypatch.setattr(TableSet, "write", counted)


def test_a_stopped_run_keeps_its_finished_tables(spark, monkeypatch):
    m, tables = load_model(spark, sf_dir("sf0.001")), new_tables(spark)
    want = {
        "purchase_history": facts.purchase_history(m),
        "purchase_periods": facts.purchase_periods(m),
        "customer_profiles": customers.customer_profiles(m),
        "group_profiles": groups.group_profiles(m),
    }
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        stop_after(patched, 3)
        refresh.materialize_derived(m, tables, "a")
    stopped = TableSet(spark, tables.folder)
    kept = dict(stopped.tables)
    assert not stopped.finished and len(kept) == 3
    counts = {r.table_name: r.row_count for r in refresh.materialize_derived(m, stopped, "a").collect()}
    done = TableSet(spark, tables.folder, published=True)
    assert {name: done.tables[name] for name in kept} == kept
    for name, df in want.items():
        assert done.read(name).columns == df.columns
        assert _rows(done.read(name)) == _rows(df), name
        assert counts[name] == df.count()
    refresh.materialize_derived(m, done, "a")
    assert not set(map(str, done.tables.values())) & set(map(str, kept.values())), "a new run replaces all tables"


def test_a_stopped_run_over_other_inputs_is_not_carried_on(spark, monkeypatch):
    tables = new_tables(spark)
    one, two = spark.range(1), spark.range(2)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        stop_after(patched, 1)
        build(tables, "old", {"a": lambda: one, "b": lambda: one})
    build(tables, "new", {"a": lambda: two, "b": lambda: two})
    assert tables.read("a").count() == 2
    with pytest.raises(ValueError):
        TableSet(spark, tempfile.mkdtemp(), published=True)


def test_offers_run_equals_each_kind(spark):
    m = load_model(spark, sf_dir("sf0.001"))
    run = refresh.offers_run(m, new_tables(spark), "a", method=1)
    kinds = {
        "average_check": offers.average_check_offers(m, 1, "2021-02-05", "2022-04-21", 100, 1.5, 4, 61, 25),
        "visits": offers.visit_offers(m, "2022-09-01", "2022-09-30", 3, 1500, 99, 15),
        "cross_sell": offers.cross_sell_offers(m, 3, 1500, 1, 150, 150),
    }
    for kind, df in kinds.items():
        got = run.filter(F.col("offer_type") == kind)
        cols = [c for c in df.columns if c in got.columns]
        assert _rows(got.select(cols)) == _rows(df.select(cols)), kind
    assert run.filter(F.col("offer_type") == "cross_sell").count() > 0
    with pytest.raises(ValueError):
        refresh.offers_run(m, new_tables(spark), "a", method=5)


def test_offers_run_by_count_has_the_terms_of_its_own_query(spark):
    data = sf_dir("sf0.001")
    run = refresh.offers_run(load_model(spark, data), new_tables(spark), "a", method=2)
    alone = jobs.average_check_offers_by_count(spark, data)
    got = run.filter(F.col("offer_type") == "average_check").select([c for c in alone.columns if c in run.columns])
    assert _rows(got) == _rows(alone.select(got.columns))
