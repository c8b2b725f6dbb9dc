"""URL verdicts from host and path rules, found through hashed expressions.

Every URL is expanded into the strings a rule could have: each suffix of its host
joined with each prefix of its path.  These meet the rules in an equi-join on four
bytes of their SHA-256; the full digest then confirms the match and the longest rule
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH_PREFIX = 8  # hexadecimal digits


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, UPPER, UPPER.lower())


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased.

    Empty for a null URL and for one without ``://``.
    """
    return lower_ascii(F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where ``url_host`` is undefined."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with columns ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains when the URL's path starts with the rule's path.  The longest fitting rule
    wins; between equal rules the last verdict in the alphabet
    wins, so ``block`` beats ``allow``.  URLs that no rule
    fits get a null ``rule`` and the verdict ``default``.  Rules with a null host, path or
    verdict are ignored; an empty rule table leaves every URL at the default.  Columns of
    ``urls`` that are named like the new ones are replaced.  Repeated rows stay repeated.
    """
    keyed = urls.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).drop("rule", "verdict")
    known = (
        rules.dropna(subset=["host", "path", "verdict"])
        .select(
            F.concat(lower_ascii(F.col("host")), "path").alias("rule"),
            "verdict",
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_length"),
        )
    )
    # Only expressions as deep as some rule can match: their shapes bound the expansion.
    shape = known.agg(F.max("labels"), F.sort_array(F.collect_set("path_length"))).first()
    hashed = known.groupBy("rule").agg(F.max("verdict").alias("verdict")).withColumn("digest", F.sha2("rule", 256))
    found = (
        keyed.select("host", "path").distinct()
        .withColumn("expression", F.explode(_expressions(shape[0] or 0, shape[1])))
        .withColumn("_digest", F.sha2("expression", 256))
        .join(hashed.withColumn("_key", F.substring("digest", 1, HASH_PREFIX)), F.substring("_digest", 1, HASH_PREFIX) == F.col("_key"))
        .where(F.col("_digest") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("_best"))
    )
    return (
        keyed.join(found, ["host", "path"], "left")
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))})
        .select(*[c for c in urls.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", "rule", "verdict")
    )


def _expressions(labels: int, path_lengths: list[int]) -> Column:
    """Host suffixes of up to ``labels`` labels, each with the path's prefixes of the given lengths."""
    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    lengths = F.array(*[F.lit(n) for n in path_lengths]).cast("array<int>")
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
