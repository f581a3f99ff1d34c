"""Secret scanning with an incremental ledger of text versions.

Repositories, crawls and archives hold the same content under many paths and at many
times. Every version is addressed by the SHA-256 of its text. A ledger remembers, for each
address and version of the rules, what was found, so a scan reads only contents that these
rules have not seen; the findings are then joined back to every path that holds them.

Only Spark expressions are used. A rule's matches come from ``regexp_extract_all``, and
their places from the lengths of the texts between them, which ``split`` returns.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.corpus import hex_sha256, stored, table, texts

SPANS = "array<struct<start:int,kind_no:int,kind:string,end:int>>"
LEDGER = f"blob string, rules string, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", "(AKIA[A-Z0-9]+)", group=1, least=20),
    Rule("hex", "([0-9a-f]{24,})", group=1, least=24),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name that changes with any change of the rules."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _span(start: Column, number: int, rule: Rule, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(number).alias("kind_no"), F.lit(rule.kind).alias("kind"), end.alias("end"))


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Spans of all matches of a rule in code points, the end exclusive."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    kept_parts = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.split(text, rule.pattern, -1)
    pieces = F.arrays_zip(
        F.transform(between, lambda part: F.length(part)).alias("gap"),
        F.transform(matches, lambda part: F.length(part)).alias("size"),
        F.transform(kept_parts, lambda part: F.length(part)).alias("judged"),
    )
    # Every fold copies the list that it builds. Pieces are therefore folded in runs, about as many as a run
    # has pieces, so a text with very many matches is not copied once for each of them.
    run = F.ceil(F.sqrt(F.size(pieces))).cast("int")
    runs = F.transform(F.sequence(F.lit(1), F.size(pieces), run), lambda first: F.slice(pieces, first, run))
    start = F.struct(F.lit(0).alias("position"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["position"] + piece["gap"]
        end = begin + F.coalesce(piece["size"], F.lit(0))
        fits = F.coalesce(piece["judged"] >= rule.least, F.lit(False))
        found = F.when(fits, F.concat(state["found"], F.array(_span(begin, number, rule, end)))).otherwise(state["found"])
        return F.struct(end.alias("position"), found.alias("found"))

    def follow(state: Column, part: Column) -> Column:
        """A run's spans count from its own beginning; here they move behind the runs before it."""
        moved = F.transform(
            part["found"], lambda s: _span(state["position"] + s["start"], number, rule, state["position"] + s["end"])
        )
        return F.struct(
            (state["position"] + part["position"]).alias("position"), F.concat(state["found"], F.array(moved)).alias("found")
        )

    begun = F.struct(F.lit(0).alias("position"), F.array().cast(f"array<{SPANS}>").alias("found"))
    found = F.flatten(F.aggregate(F.transform(runs, lambda part: F.aggregate(part, start, step)), begun, follow)["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for contents that ``rules`` have not scanned yet.

    ``versions`` has ``doc_id``, ``text`` and ``blob``, the address of the text. One
    version of each unseen content is read; contents without a finding get a row too.
    Append the result to the ledger after each scan.
    """
    version = rules_version(rules)
    unseen = versions.select("doc_id", "blob")
    if ledger is not None:
        unseen = unseen.join(ledger.filter(F.col("rules") == version).select("blob"), "blob", "left_anti")
    readers = unseen.groupBy(F.col("blob").alias("_blob")).agg(F.min("doc_id").alias("_reader"))
    is_reader = (F.col("blob") == F.col("_blob")) & F.col("doc_id").eqNullSafe(F.col("_reader"))
    chosen = versions.join(readers, is_reader, "left_semi").select("blob", "text")
    spans = F.array_sort(F.concat(*(_spans(F.col("text"), n, rule) for n, rule in enumerate(rules))))
    scanned = chosen.select("blob", F.lit(version).alias("rules"), spans.alias("spans"))
    return scanned.dropDuplicates(["blob"])  # repeated rows of one reader


def find_secrets(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Findings for every document, and the rows to append to the ledger.

    The findings have ``doc_id``, ``blob`` and ``spans``, ordered by start and then by the
    order of the rules. A null text counts as empty and has no spans, as has any text
    without a match; repeated rows each get the findings of their text; no rows give no
    rows. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    versions = texts(documents).withColumn("blob", hex_sha256(F.col("text")))
    new = stored(scan_unseen(versions, ledger, rules), "secret-ledger")
    known = new if ledger is None else ledger.filter(F.col("rules") == rules_version(rules)).unionByName(new)
    found = known.filter(F.size("spans") > 0).select("blob", "spans")
    nothing = F.array().cast(SPANS)
    findings = versions.select("doc_id", "blob").join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", nothing).alias("spans")
    )
    return findings, new


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all of ``documents``: a count per rule, the places, and their digest."""
    findings, _ = find_secrets(table(spark, tables_dir, "documents"))
    listed = F.array_join(
        F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return findings.select(
        "doc_id",
        *(count(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        hex_sha256(listed).alias("base_sha256"),
        listed.alias("spans"),
    )
