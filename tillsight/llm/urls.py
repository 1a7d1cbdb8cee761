"""URL filter rules, each found through its rarest literal token.

Running every rule's pattern on every URL costs rules times URLs.  A pattern can
only match a URL that has all of the rule's literal tokens, so each rule is
filed under the one of them that fewest URLs have.  The tokens of a URL fetch
the few rules filed under them, and only those run their patterns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

RULES = "rule string, action string, pattern string, tokens array<string>, given boolean"

# Words that mark a host as unwanted wherever they stand as a word of its own.
UNWANTED_HOST_WORDS = ("adult", "porn", "sex", "xxx", "casino", "betting", "spam", "phishing", "malware", "warez")


def host_of(url: Column) -> Column:
    """What stands between :// and the next / ? or #, in lower case; '' without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def site_rule(rule: str, action: str) -> tuple:
    """A rule 'host/path': fits the host and its subdomains where the path
    starts with the rule's.  The path's last token may go on in a URL, so it is
    no literal token unless something ends it."""
    host, _, path = rule.partition("/")
    whole = re.findall(r"[a-z0-9]+", f"{host}/" + re.sub(r"[A-Za-z0-9]+$", "", path).lower())
    return rule, action, rf"^(?:[^/]*\.)?\Q{host}/{path}\E", sorted(set(whole)), True


def host_word_rule(word: str) -> tuple:
    """Blocks hosts with this word between dots, hyphens or the ends."""
    return word, "block", rf"^(?:[^/]*[.-])?\Q{word}\E(?:[.-][^/]*)?(?:/|$)", [word], False


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", key: str = "page_id") -> DataFrame:
    """One row (key, host, path, rule, verdict) per row of ``pages``.

    ``rules`` has the columns of ``RULES``.  The longest fitting rule that is
    ``given`` decides (of equal ones the first in code-point order); without
    one, any other fitting rule does, and else the URL is allowed.  A null URL
    or one without :// has an empty host and path and is allowed.  Rules
    without a literal token can't be filed and raise an error when they are
    read.  Repeated keys are judged row by row."""
    rows = pages.select(key, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    place = F.concat("host", "path")
    tokens = F.array_distinct(F.regexp_extract_all(F.translate(place, _UPPER, _LOWER), F.lit("[a-z0-9]+"), F.lit(0)))
    urls = rows.select(place.alias("place"), tokens.alias("tokens")).distinct()
    has = urls.select("place", F.explode("tokens").alias("token"))

    wanted = rules.select("rule", "action", "pattern", "given", F.explode(
        F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.raise_error(F.concat(F.lit("no literal token in rule "), "rule")))
    ).alias("token"))
    counts = has.join(wanted.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    filed = (
        wanted.join(counts, "token", "left")
        .groupBy("rule", "action", "pattern", "given")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token"))["token"].alias("token"))
    )
    fits = has.join(filed, "token").filter(F.expr("place rlike pattern"))
    best = fits.groupBy("place").agg(
        F.min(F.struct((~F.col("given")).alias("late"), (-F.length("rule")).alias("short"), "rule", "action")).alias("best")
    )
    judged = rows.withColumn("place", place).join(best, "place", "left")
    return judged.select(
        key, "host", "path",
        F.when(~F.col("best.late"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.action", F.lit("allow")).alias("verdict"),
        F.when(F.col("best.late"), F.col("best.rule")).alias("host_word"),
    )


def rule_table(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    """The rules of ``site_rule`` and ``host_word_rule`` as a table."""
    return spark.createDataFrame(rules, RULES)
