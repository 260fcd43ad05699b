"""Judge URLs by fixed rules, and the rest by rules mined from labelled URLs.

The miner sees a URL as a set of tokens: the ends of its host name, the parts
of its path and the names of its query parameters.  FP-growth finds token sets
that are frequent among labelled URLs; a set whose URLs are mostly to be
blocked becomes a rule.  Rules are looked up by an inverted index: a URL meets
only rules that list its tokens, and a rule fires once all of its tokens are
found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.stages import write_once

ALLOW, BLOCK = "allow", "block"
_BLOCKED = "label:block"

# Host suffix, beginning of the path, verdict.
SITE_RULES = (
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("org", "/", ALLOW),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z in lower case) and path; both empty without ``://`` or for NULL."""
    parts = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(parts(1), upper, lower), parts(2)


def fixed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = SITE_RULES) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; NULL if none fits.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        name, verdict = F.when(fits, F.lit(site + start)).otherwise(name), F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL; parts that are only digits count as one token."""
    host, path = host_and_path(url)
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    ends = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels), F.lit(1))),
        lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, F.greatest(F.size(labels), F.lit(1))), ".")),
    )
    steps = F.filter(F.split(path, "/"), lambda x: x != "")
    steps = F.transform(steps, lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"^[0-9]+", "#")))
    names = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), 1), lambda x: F.concat(F.lit("query:"), x))
    return F.array_distinct(F.concat(ends, steps, names))


def mine_rules(labelled: DataFrame, support: float = 0.002, confidence: float = 0.6) -> DataFrame:
    """``rule_no, tokens, confidence``: token sets whose labelled URLs are mostly blocked.

    ``labelled`` has ``url`` and ``blocked`` (boolean).  A rule covers at least
    the share ``support`` of the labelled URLs, and at least the share
    ``confidence`` of those it covers are blocked.  Rows with a NULL in either
    column are left out.
    """
    items = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(
        F.concat(url_tokens(F.col("url")), F.when(F.col("blocked"), F.array(F.lit(_BLOCKED))).otherwise(F.array().cast("array<string>"))).alias("items")
    )
    items = write_once(items, "baskets")
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    found = found.where(F.col("consequent") == F.array(F.lit(_BLOCKED)))
    return write_once(
        found.select(F.xxhash64(F.array_sort("antecedent")).alias("rule_no"), F.array_sort("antecedent").alias("tokens"), "confidence"), "rules"
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, confidence`` for each distinct URL that fires a mined rule, with the best rule's confidence."""
    index = rules.select("rule_no", "confidence", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    tokens = urls.select("url").where("url IS NOT NULL").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    return (
        tokens.join(index, "token")
        .groupBy("url", "rule_no", "needed", "confidence")
        .agg(F.count("*").alias("found"))
        .where("found = needed")
        .groupBy("url")
        .agg(F.max("confidence").alias("confidence"))
    )


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, confidence`` for every row of ``pages`` (``page_id, url``).

    A fixed rule decides where one fits.  Elsewhere a URL that fires a mined
    rule is blocked, with that rule's ``confidence``, and any other allowed, as
    are NULL URLs and those without a host.  Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    name, verdict = fixed_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", name).withColumn("_fixed", verdict)
    fired = match_rules(judged.where("_fixed IS NULL"), mine_rules(labelled))
    mined = F.when(F.col("_fixed").isNull(), F.col("confidence"))
    return judged.join(fired, "url", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("_fixed", F.when(F.col("confidence").isNotNull(), F.lit(BLOCK)).otherwise(F.lit(ALLOW))).alias("verdict"),
        mined.alias("confidence"),
    )


def page_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for all pages; pages whose document is labelled as low quality or toxic teach the miner."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    return judge_urls(pages, pages.join(labels, "page_id").select("url", "blocked"))
