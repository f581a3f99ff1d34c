"""Filtering page addresses by rules and by learned path templates.

A list of rules settles the addresses it covers. The others are judged by a tree of path
templates, learned per host from labelled addresses and from those that the rules settle:

1. segments that vary by their looks, as they hold a digit, become a wildcard. The tree is as deep
   as it takes to tell all labelled paths apart;
2. sibling branches whose share of blocked pages does not differ significantly from that of
   all labelled siblings together are merged, so that their evidence adds up;
3. a template is rejected when the share of blocked pages of its merged branch, smoothed
   towards a low prior so that little evidence condemns nothing, reaches a threshold, and so
   does its own share. A template without settled addresses is never rejected.

The tree is learned on one row per distinct template, not per page. Only Spark expressions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.corpus import stored, table

BLOCK, ALLOW = "block", "allow"
# Host, path prefix and verdict. A rule covers its host and all subdomains.
RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Names that no segment can have, since it holds no slash: a wildcard, and merged branches.
VARYING, MERGED = "/*", "/+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(known, pattern, 1), UPPER, LOWER), F.regexp_extract(known, pattern, 2)


def longest_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that covers an address, as a struct of ``rule`` and ``verdict``, or null."""
    found = []
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found.append(F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def path_template(path: Column) -> Column:
    """The segments of a path; what varies by its looks is a wildcard already."""
    segments = F.split(path, "/", -1)
    return F.transform(
        F.slice(segments, F.lit(2), F.size(segments)), lambda segment: F.when(segment.rlike("[0-9]"), F.lit(VARYING)).otherwise(segment)
    )


def _depth(tree: DataFrame) -> int:
    """The last level on which labelled templates of a host part."""
    steps = tree.select("host", "template", F.posexplode("template").alias("level", "segment"))
    nodes = steps.groupBy("host", "level", F.slice("template", F.lit(1), F.col("level"))).agg(
        F.min("segment").alias("first"), F.max("segment").alias("last")
    )
    return 1 + (nodes.filter("first <> last").agg(F.max("level")).first()[0] or 0)


def template_verdicts(
    labelled: DataFrame,
    prior: float = 0.1,
    prior_pages: float = 5.0,
    purity: float = 0.8,
    z: float = 1.96,
) -> tuple[DataFrame, int]:
    """Rejected templates as ``host`` and ``template``, and the depth to which templates are cut.

    ``labelled`` has ``host``, ``template`` (array of segments) and ``blocked`` (boolean, null: unknown).
    """
    whole = stored(
        labelled.filter(F.col("blocked").isNotNull())
        .groupBy("host", "template")
        .agg(F.count(F.lit(1)).alias("_known"), F.count(F.when(F.col("blocked"), 1)).alias("_blocked")),
        "url-templates",
    )
    depth = _depth(whole)
    cut = F.slice("template", 1, depth).alias("template")
    tree = whole.groupBy("host", cut).agg(F.sum("_known").alias("_known"), F.sum("_blocked").alias("_blocked"))
    tree = stored(tree.withColumn("_general", F.array().cast("array<string>")), "url-tree")
    for level in range(depth):
        segment = F.get("template", F.lit(level)).alias("_segment")
        branches = tree.groupBy("host", "_general", segment).agg(F.sum("_known").alias("_n"), F.sum("_blocked").alias("_b"))
        branches = branches.filter(F.col("_segment").isNotNull())
        families = branches.groupBy("host", "_general").agg(F.sum("_n").alias("_all_n"), F.sum("_b").alias("_all_b"))
        share = F.col("_all_b") / F.col("_all_n")
        similar = F.abs(F.col("_b") / F.col("_n") - share) <= z * F.sqrt(share * (1 - share) / F.col("_n"))
        named = branches.join(families, ["host", "_general"]).select(
            "host", "_general", "_segment", F.when(similar, F.lit(MERGED)).otherwise(F.col("_segment")).alias("_name")
        )
        longer = F.when(F.col("_name").isNull(), F.col("_general")).otherwise(F.concat("_general", F.array("_name")))
        tree = tree.withColumn("_segment", segment).join(named, ["host", "_general", "_segment"], "left")
        tree = stored(tree.withColumn("_general", longer).drop("_segment", "_name"), "url-tree")
    smoothed = (F.sum("_blocked") + prior * prior_pages) / (F.sum("_known") + prior_pages)
    rejected = tree.groupBy("host", "_general").agg(smoothed.alias("_purity")).filter(F.col("_purity") >= purity)
    pure = tree.filter(F.col("_blocked") >= purity * F.col("_known"))
    return pure.join(rejected, ["host", "_general"], "left_semi").select("host", "template"), depth


def judge_pages(pages: DataFrame, rules: tuple = RULES, labels: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rule`` is the longest rule that covers the address, else null, and then the verdict is
    that of the path's template, learned from the pages that rules settle and from ``labels``,
    if given: addresses in ``url``, each ``blocked`` or not (null: unknown). A null address, or one
    without ``://``, has an empty host and path and is allowed, unless labels reject such
    addresses; repeated rows are judged alike, and labels count as often as they are given; no
    rows give no rows. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = located.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("template", path_template(F.col("path")))
    known = ruled.select("host", "template", (F.col("_rule.verdict") == BLOCK).alias("blocked"))
    if labels is not None:
        known = known.unionByName(labels.select(host.alias("host"), path_template(path).alias("template"), F.col("blocked").cast("boolean")))
    rejected, depth = template_verdicts(known)
    learned = F.when(F.col("_rejected"), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    cut = ruled.withColumn("template", F.slice("template", 1, depth))
    return cut.join(rejected.withColumn("_rejected", F.lit(True)), ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), learned).alias("verdict"),
    )


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every row of ``pages``."""
    return judge_pages(table(spark, tables_dir, "pages"))
