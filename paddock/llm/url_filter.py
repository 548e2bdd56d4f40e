"""URL filter: host and path rules, and path templates learned from labelled URLs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.line_dedup import url_host
from paddock.session import feed_path, shared_dir

# (verdict, host, path): fits the host and its subdomains if the URL's path starts with the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

MIN_VARIANTS = 10
VARIABLE_SHARE = 0.5
PRIOR_WEIGHT = 2.0
REJECT_PURITY = 0.8


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct (length, host_length, rule, verdict); null if none does.

    Rules are a short list kept with the job; of two that are as long, the one with the longer host wins.
    """

    def fitted(verdict: str, rule_host: str, rule_path: str) -> Column:
        on_host = (host == rule_host) | host.endswith(f".{rule_host}")
        rule = F.struct(
            F.lit(len(rule_host + rule_path)).alias("length"),
            F.lit(len(rule_host)).alias("host_length"),
            F.lit(rule_host + rule_path).alias("rule"),
            F.lit(verdict).alias("verdict"),
        )
        return F.when(on_host & path.startswith(rule_path), rule)

    return F.array_max(F.array(*[fitted(*r) for r in rules]))


def path_templates(urls: DataFrame) -> DataFrame:
    """(host, shape, template, labelled, blocked) for rows (host, path, bad), ``bad`` null where unlabelled.

    A shape is a path with every number written as 0. Level by level, a segment becomes ``*``
    where the segments under one branch hardly repeat, and ``~`` where the share of bad URLs
    below it does not differ from that of its labelled siblings by more than chance. A branch
    ends where its paths no longer differ or have no label. Counts are those of the whole template.
    """
    shapes = (
        urls.select("host", F.regexp_replace("path", "[0-9]+", "0").alias("shape"), "bad")
        .groupBy("host", "shape")
        .agg(F.count(F.lit(1)).alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("blocked"))
        .withColumn("segments", F.split("shape", "/"))
        .withColumn("template", F.lit(""))
        .checkpoint()
    )
    counts, done = ("pages", "labelled", "blocked"), []
    while True:
        ends = [F.min("segments").alias("least"), F.max("segments").alias("most")]
        growing = shapes.groupBy("host", "template").agg(F.sum("labelled").alias("known"), *ends).where("known > 0 AND least != most")
        done.append(shapes.join(growing, ["host", "template"], "left_anti").drop("segments"))
        # What all paths of a branch begin with is passed at once, however long it is.
        fork = F.array_position(F.zip_with("least", "most", lambda a, b: a.eqNullSafe(b)), False)
        passed = F.transform(F.slice("least", F.lit(1), fork - 1), lambda part: F.concat(F.lit("/"), part))
        shapes = (
            shapes.join(growing.select("host", "template", fork.cast("int").alias("fork"), F.array_join(passed, "").alias("passed")), ["host", "template"])
            .withColumn("template", F.concat("template", "passed"))
            .withColumn("segment", F.get("segments", F.col("fork") - 1))
            .withColumn("segments", F.slice("segments", F.col("fork") + 1, F.greatest(F.size("segments") - F.col("fork"), F.lit(0))))
            .drop("fork", "passed")
            .checkpoint()
        )
        if shapes.isEmpty():
            break
        branches = shapes.where(F.col("segment").isNotNull()).groupBy("host", "template", "segment").agg(*[F.sum(c).alias(c) for c in counts])
        parents = branches.groupBy("host", "template").agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("pages").alias("all_pages"),
            (F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0))).alias("rate"),
        )
        variable = (F.col("variants") >= MIN_VARIANTS) & (F.col("variants") >= F.col("all_pages") * VARIABLE_SHARE)
        expected, spread = F.col("labelled") * F.col("rate"), F.sqrt(F.col("labelled") * F.col("rate") * (1 - F.col("rate")))
        similar = (F.col("labelled") > 0) & (F.col("variants") > 1) & (F.abs(F.col("blocked") - expected) <= 2 * spread)
        name = F.when(variable, "*").when(similar, "~").otherwise(F.col("segment"))
        named = branches.join(parents, ["host", "template"]).select("host", "template", "segment", name.alias("name"))
        shapes = (
            shapes.join(named, ["host", "template", "segment"], "left")
            .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), "name")))
            .drop("segment", "name")
            .checkpoint()
        )
    ended = reduce(DataFrame.unionByName, done)
    totals = ended.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    return ended.select("host", "shape", "template").join(totals, ["host", "template"]).select("host", "shape", "template", "labelled", "blocked")


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES, bad: str | None = None) -> DataFrame:
    """The pages with host, path, rule and verdict added (columns of these names are replaced).

    A fitting rule decides. Any other URL is blocked if its path template is labelled bad
    often enough: (bad + prior * PRIOR_WEIGHT) / (labelled + PRIOR_WEIGHT), with the share of
    bad among all labels as the prior, reaches REJECT_PURITY; a template without labels is
    allowed. Labels come from the boolean column ``bad``, or from the rules' own verdicts.
    Null and malformed URLs have an empty host and path; repeated rows are judged alike;
    an empty table gives no rows.
    """
    shared_dir(pages.sparkSession)
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*others, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = parts.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    label = F.col(bad) if bad else F.col("_rule.verdict") == "block"
    templates = path_templates(judged.select("host", "path", label.alias("bad"))).checkpoint()
    total = templates.select("host", "template", "labelled", "blocked").distinct().agg(F.sum("blocked"), F.sum("labelled")).first()
    prior = (total[0] or 0) / (total[1] or 1)
    purity = (F.col("blocked") + prior * PRIOR_WEIGHT) / (F.col("labelled") + PRIOR_WEIGHT)
    rejected = templates.where((F.col("labelled") > 0) & (purity >= REJECT_PURITY)).select("host", F.col("shape").alias("_shape"), F.lit("block").alias("_learned"))
    return (
        judged.withColumn("_shape", F.regexp_replace("path", "[0-9]+", "0"))
        .join(rejected, ["host", "_shape"], "left")
        .select(
            *others,
            "host",
            "path",
            F.col("_rule.rule").alias("rule"),
            F.coalesce("_rule.verdict", "_learned", F.lit("allow")).alias("verdict"),
        )
    )


def run_judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, the rule that fits and the verdict."""
    pages = spark.read.parquet(feed_path(tables_dir, "pages")).select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
