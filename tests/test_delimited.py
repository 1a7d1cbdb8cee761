"""Delimited export and import round trips, tricky text included."""

import tempfile

import pytest

from builders import D, T, model
from tillsight.sources import delimited


@pytest.fixture(scope="module")
def m(spark):
    # Made-up people with awkward text: Cyrillic, emoji, tabs, quotes, newlines, spaces.
    return model(
        spark,
        people=[
            (1, "Анна", " ведущий пробел", "a@b.test", "+79990000000"),
            (2, "Emoji 😀", 'quote "x"', "", None),
            (2, "Emoji 😀", 'quote "x"', "", None),
            (3, "tab\there", "line\nbreak", "trailing ", "comma,inside"),
        ],
        cards=[(10, 1)],
        product_groups=[(1, "Хлеб")],
        products=[(1, "Батон", 1)],
        store_prices=[(1, 1, D("1.1234567890123"), None)],
        receipts=[(1, 10, D("12.3456789012"), T("2023-02-03 09:05:07"), 1), (2, 10, None, None, 1)],
        receipt_lines=[(1, 1, D("0.386"), D("10"), D("9"), D("1")), (1, 1, D("0.386"), D("10"), D("9"), D("1"))],
        as_of=[(T("2023-04-01 18:45:30"),)],
    )


@pytest.mark.parametrize("sep", ["\t", ","])
def test_receipts_round_trip(spark, m, sep):
    back = delimited.export_delimited_roundtrip(m, tempfile.mkdtemp(prefix="tillsight-csv-"), sep)
    assert sorted(back.collect()) == sorted(m.receipts.collect())


@pytest.mark.parametrize("sep", ["\t", ","])
def test_model_round_trip(spark, m, sep):
    out = tempfile.mkdtemp(prefix="tillsight-csv-")
    counts = {r["table_name"]: r["row_count"] for r in delimited.export_model_roundtrip(m, out, sep).collect()}
    assert counts["people"] == 4 and counts["receipt_lines"] == 2 and counts["as_of"] == 1
    back = delimited.read_delimited(spark, "people", f"{out}/people", sep)
    assert sorted(back.collect(), key=repr) == sorted(m.people.collect(), key=repr)


def test_timestamps_use_one_digit_hour(spark, m):
    out = tempfile.mkdtemp(prefix="tillsight-csv-")
    delimited.write_delimited(m.receipts, f"{out}/r")
    text = "\n".join(r[0] for r in spark.read.text(f"{out}/r").collect())
    assert "03.02.2023 9:05:07" in text
    assert "\tNULL\t" in text


def test_strict_delimited_load_rejects_broken_rules(spark, m):
    from tillsight.operators.quality import LoadRejected

    out = tempfile.mkdtemp(prefix="tillsight-csv-")
    paths = delimited.export_model(m, out)
    with pytest.raises(LoadRejected):
        delimited.load_delimited_model(spark, paths, strict=True)
