"""Persons behind customer ids: people who registered several times are found by
the email or phone they share."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.components import components
from tillsight.operators.quality import EMAIL_PATTERN


def contacts(people: DataFrame) -> DataFrame:
    """The distinct (customer_id, contact) of all people: emails without blanks around
    them and in small letters, phones as 7 and ten digits.  Values that are neither
    a whole email nor a phone of 11 digits starting with 7 or 8 are none."""
    trimmed = F.btrim("customer_primary_email", F.lit(" \t\r\n"))
    email = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    digits = F.regexp_replace("customer_primary_phone", "[^0-9]", "")
    found = F.array(
        F.when(email.rlike(EMAIL_PATTERN), email),
        F.when(digits.rlike(r"\A[78][0-9]{10}\z"), F.concat(F.lit("7"), F.substring(digits, 2, 10))),
    )
    named = people.filter("customer_id is not null").select("customer_id", F.explode(found).alias("contact"))
    return named.filter("contact is not null").distinct()


def persons(people: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per customer_id of people or cards: person_id is the smallest
    customer_id that it shares a contact with, directly or through others.  Rows
    without a customer_id are left out.

    Each customer is linked with the first holder of a contact only, so a phone that
    very many people gave makes no pairs among them."""
    known = contacts(people)
    first = known.groupBy("contact").agg(F.min("customer_id").alias("b"))
    roots = components(known.join(first, "contact").select(F.col("customer_id").alias("a"), "b"))
    ids = people.select("customer_id").union(cards.select("customer_id")).filter("customer_id is not null").distinct()
    return ids.join(roots, F.col("customer_id") == F.col("node"), "left").select("customer_id", F.coalesce("root", "customer_id").alias("person_id"))


def cards_by_person(cards: DataFrame, owners: DataFrame) -> DataFrame:
    """The cards with the person as their owner, so that every analysis made from them
    sees one purchase history per person."""
    return cards.join(owners, "customer_id", "left").select("customer_card_id", F.col("person_id").alias("customer_id"))
