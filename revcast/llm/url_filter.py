"""Judges urls by host rules and by how good the pages of their path template are.

The paths of a host form a tree.  Segments that vary, such as numbers, become
wildcards; so does every branch whose labelled pages are as good as those of its
siblings.  What stays apart are branches that differ.  A template is rejected if
the share of good pages among its labelled ones, drawn towards the share of all
pages, is low.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.store import stored
from revcast.llm.text import lower_ascii

#: Verdicts by host and the start of the path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words in a host that label its pages as bad.
BAD_HOSTS = ["bets", "casino", "pills", "poker", "porn", "spam", "viagra"]
#: Standard errors by which a branch must differ from its siblings to stay apart.
APART = 3.0
#: Labelled pages that the overall share of good pages counts for in every template.
PRIOR = 5.0
LEAST_PURITY = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for null urls and those without ``://``."""
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path starts the url's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def path_segments(path: Column) -> Column:
    """The segments of a path; those with a digit or over 24 characters are ``*``."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 24), "*").otherwise(s))


def template_purity(urls: DataFrame) -> DataFrame:
    """``host``, ``segments``, ``template`` and ``purity`` for the distinct paths of ``urls(host, segments, good)``.

    ``good`` is 1 or 0 for labelled urls and null for others.  The tree is followed
    as deep as branches can still differ; from there on all segments are wildcards.
    """
    paths = stored(
        urls.groupBy("host", "segments").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("g")), "url-paths"
    )
    good, labelled = paths.agg(F.sum("g"), F.sum("n")).first()
    overall = good / labelled if labelled else 1.0
    tree, settled, level = paths.withColumn("template", F.lit("")), [], 0
    while not settled or not tree.isEmpty():
        tree = tree.withColumn("next", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        branches = tree.groupBy("host", "template", "next").agg(F.sum("n").alias("bn"), F.sum("g").alias("bg"))
        parents = branches.groupBy("host", "template").agg(F.sum("bn").alias("pn"), F.sum("bg").alias("pg"))
        rest, mean = F.col("pn") - F.col("bn"), (F.col("pg") + 1) / (F.col("pn") + 2)
        error = F.sqrt(mean * (1 - mean) * (1 / F.greatest("bn", F.lit(1)) + 1 / F.greatest(rest, F.lit(1))))
        gap = F.abs(F.col("bg") / F.greatest("bn", F.lit(1)) - (F.col("pg") - F.col("bg")) / F.greatest(rest, F.lit(1)))
        differs = (F.col("bn") > 0) & (rest > 0) & (gap > APART * error)
        # Of n labelled pages, no branch can differ by more than sqrt(n) errors, and none at all if all are good or all bad.
        mixed = (F.col("pn") > APART**2) & (F.col("pg") > 0) & (F.col("pg") < F.col("pn"))
        kept = branches.join(parents, ["host", "template"]).select(
            "host", "template", "next", mixed.alias("mixed"), F.when(differs, F.concat(F.lit("/"), "next")).otherwise("/*").alias("step")
        )
        step = F.when(F.col("next") == "", "").when(F.col("mixed"), F.col("step")).otherwise(F.repeat(F.lit("/*"), F.size("segments") - level))
        judged = tree.join(kept, ["host", "template", "next"]).withColumns(
            {"template": F.concat("template", step), "ends": (F.col("next") == "") | ~F.col("mixed")}
        )
        judged = stored(judged.drop("next", "step", "mixed"), "url-templates")
        settled.append(judged.where("ends").drop("ends"))
        tree, level = judged.where("not ends").drop("ends"), level + 1
    tree = reduce(DataFrame.unionByName, settled)
    purity = tree.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("g").alias("g"))
    purity = purity.select("host", "template", ((F.col("g") + PRIOR * overall) / (F.col("n") + PRIOR)).alias("purity"))
    return tree.join(purity, ["host", "template"]).select("host", "segments", "template", "purity")


def judge_urls(urls: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``urls`` has a ``url`` and a label ``good`` (1, 0 or null).  A rule decides
    alone; without one, the url's template does.  Hosts without labelled urls are
    judged by the overall share of good ones.
    """
    host, path = host_and_path(F.col("url"))
    parts = urls.withColumns({"host": host, "path": path}).withColumn("segments", path_segments(F.col("path")))
    templates = template_purity(parts.select("host", "segments", "good"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None)
    by_template = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    return (
        parts.join(templates, ["host", "segments"])
        .withColumn("rule", rule)
        .withColumn("verdict", F.coalesce(ruled, by_template))
        .drop("segments", "good")
    )


def judge_pages(spark: SparkSession, location: str) -> DataFrame:
    """Every page's host, path, rule and verdict.

    Pages are labelled by words in their host and else by the quality label of
    the document whose number ends the url's path.
    """
    pages = spark.read.parquet(f"{location}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{location}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    host, path = host_and_path(F.col("url"))
    number = F.regexp_extract(path, r"/([0-9]{1,18})(?:\.[a-z]+)?/?$", 1)
    bad = host.rlike("|".join(BAD_HOSTS))
    labelled = (
        pages.withColumn("doc_id", F.when(number != "", number).cast("long"))
        .join(labels, "doc_id", "left")
        .select("page_id", "url", F.when(bad, 0).otherwise(F.col("quality")).alias("good"))
    )
    return judge_urls(labelled).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
