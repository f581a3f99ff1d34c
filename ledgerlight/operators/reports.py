"""Analytical reports over the attribution result and the collapsed logs.

Grouped reports use algebraic aggregates (count, sum, min, max, max_by, HyperLogLog,
quantile sketches), which Spark combines map-side, so a hot account or a hot day
reaches the reducer as one partial row per task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.functions.decode import TRANSACTION_FIELDS
from ledgerlight.functions.scoring import DEFAULT_RULES, holding_rules, points_of, raw_score, risk_cap, risk_score, rules_of
from ledgerlight.operators.joins import balanced_left_join

TOTAL = T.DecimalType(25, 2)


def _total_amount() -> F.Column:
    return F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL)


def score_breakdown(latest_txns: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Points of each default rule and the capped score, per transaction."""
    cols = [r.points_column().cast("int").alias(r.name) for r in rules]
    return latest_txns.select(
        "transaction_id", *cols, risk_cap(raw_score(rules)).alias("risk_score")
    )


def score_with_cap(latest_txns: DataFrame, cap: int) -> DataFrame:
    raw = raw_score()
    return latest_txns.select("transaction_id", raw.alias("raw_score"), risk_cap(raw, cap).alias("risk_score"))


def score_with_rules(latest_txns: DataFrame, rule_table: DataFrame, cap: int = 100) -> DataFrame:
    """Scores by the rules of a table, with the names of those that hold."""
    ruled = latest_txns.withColumn("_rules", rules_of(rule_table))
    held = ruled.select("transaction_id", holding_rules(F.col("_rules"), TRANSACTION_FIELDS).alias("_held"))
    return held.select(
        "transaction_id",
        risk_cap(points_of(F.col("_held")), cap).alias("risk_score"),
        F.transform("_held", lambda rule: rule["rule_name"]).alias("rules"),
    )


def rule_hit_counts(latest_txns: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Per event date and rule: transactions, hits and hit share."""
    day = F.to_date("datetime_occured")
    sums = [F.sum(F.when(r.points_column() > 0, 1).otherwise(0)).alias(r.name) for r in rules]
    daily = latest_txns.groupBy(day.alias("event_date")).agg(F.count(F.lit(1)).alias("transactions"), *sums)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(r.name).cast("long").alias("hits")) for r in rules])
    )
    return daily.select("event_date", "transactions", stacked.alias("_r")).select(
        "event_date",
        "_r.rule",
        "transactions",
        "_r.hits",
        (F.col("_r.hits") / F.col("transactions")).alias("hit_share"),
    )


def risk_score_distribution(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("currency", "risk_score").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("account_name").alias("matched"),
        _total_amount().alias("total_amount"),
    )


def account_risk_summary(latest_txns: DataFrame, latest_accts: DataFrame) -> DataFrame:
    """Activity, amounts and risk per account; only the grouped rows are joined to names."""
    per_account = latest_txns.withColumn("risk_score", risk_score()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        _total_amount().alias("total_amount"),
        F.avg("risk_score").alias("avg_score"),
        F.count(F.when(F.col("risk_score") >= 50, 1)).alias("high_risk"),
        F.count(F.when(F.col("transaction_status") == "Failed", 1)).alias("failed"),
        F.min("datetime_occured").alias("first_event"),
        F.max("datetime_occured").alias("last_event"),
    )
    names = latest_accts.select("account_id", "account_name")
    return per_account.join(names, "account_id", "left").select(
        "account_id", "account_name", "transactions", "total_amount", "avg_score",
        "high_risk", "failed", "first_event", "last_event",
    )


def top_accounts_by_volume(latest_txns: DataFrame, latest_accts: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with most transactions; the share divides by all transactions.

    Counting combines map-side, the top k is a bounded ordered take, and the total
    is a scalar subquery summing the same per-account counts (the NULL account
    included), so the rows are counted once and no step gathers more than k rows
    or one partial count per task.
    """
    per_account = latest_txns.groupBy("account_id").agg(F.count(F.lit(1)).alias("transactions"))
    total = per_account.select(F.sum("transactions")).scalar()
    counts = per_account.filter(F.col("account_id").isNotNull())
    top = counts.orderBy(F.desc("transactions"), F.asc("account_id")).limit(k)
    names = latest_accts.select("account_id", "account_name")
    ranked = top.join(names, "account_id", "left")
    w = Window.orderBy(F.desc("transactions"), F.asc("account_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "account_id",
        "account_name",
        "transactions",
        (F.col("transactions") / total).alias("share"),
    )


def daily_volume_by_currency(latest_txns: DataFrame) -> DataFrame:
    return latest_txns.groupBy(
        F.to_date("datetime_occured").alias("event_date"), "currency", "transaction_type", "transaction_status"
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        _total_amount().alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


def approx_active_accounts_per_day(latest_txns: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct accounts per day; each task sends one small sketch per day."""
    return (
        latest_txns.filter(F.col("account_id").isNotNull())
        .groupBy(F.to_date("datetime_occured").alias("event_date"))
        .agg(
            F.approx_count_distinct("account_id", rsd).alias("active_accounts"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def approx_amount_quantiles(latest_txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantile sketches per currency and type; returned values are amounts of the group."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        latest_txns.filter(F.col("amount").isNotNull())
        .groupBy("currency", "transaction_type")
        .agg(q.alias("_q"), F.count(F.when(F.col("amount") > 1000, 1)).alias("above_threshold"))
        .select(
            "currency",
            "transaction_type",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
            "above_threshold",
        )
    )


def account_type_risk_mix(attributed_typed: DataFrame) -> DataFrame:
    return attributed_typed.groupBy("account_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("risk_score").alias("avg_score"),
        F.count(F.when(F.col("risk_score") >= 50, 1)).alias("high_risk"),
        _total_amount().alias("total_amount"),
    )


def pending_backlog(latest_txns: DataFrame, as_of) -> DataFrame:
    """Transactions still Pending, aged from their event to ``as_of`` (a timestamp column)."""
    age = (F.unix_micros(as_of) - F.unix_micros("datetime_occured")) / F.lit(3_600_000_000.0)
    return latest_txns.filter(F.col("transaction_status") == "Pending").select(
        "transaction_id", "account_id", "amount", "datetime_occured", age.alias("age_hours")
    )


def status_transition_counts(status_history: DataFrame) -> DataFrame:
    pairs = F.expr(
        "transform(sequence(1, size(statuses) - 1), i -> named_struct('f', statuses[i - 1], 't', statuses[i]))"
    )
    steps = status_history.filter(F.size("statuses") >= 2).select(
        "transaction_id", F.explode(pairs).alias("_p")
    )
    return steps.groupBy(F.col("_p.f").alias("from_status"), F.col("_p.t").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("transaction_id").alias("transactions"),
    )


def unmatched_transactions(latest_txns: DataFrame, latest_accts: DataFrame) -> DataFrame:
    """Transactions that get no account name, and why; one balanced join serves both."""
    known = latest_accts.select("account_id", "account_name", F.lit(True).alias("_known"))
    rows = balanced_left_join(latest_txns, known, "account_id", "transaction_id").filter(F.col("account_name").isNull())
    reason = (
        F.when(F.col("account_id").isNull(), F.lit("no_account_id"))
        .when(F.col("_known").isNull(), F.lit("unknown_account"))
        .otherwise(F.lit("name_null"))
    )
    return rows.select("transaction_id", "account_id", reason.alias("reason"))


def latest_transactions(latest_txns: DataFrame, latest_accts: DataFrame, n: int = 5) -> DataFrame:
    """The n newest rows by event time (NULL first), ties by transaction_id.

    The n transactions are taken first, so only they are scored and joined.
    """
    order = [F.desc_nulls_first("datetime_occured"), F.asc("transaction_id")]
    top = latest_txns.orderBy(*order).limit(n).withColumn("risk_score", risk_score())
    return top.join(latest_accts.select("account_id", "account_name"), "account_id", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "transaction_id", "account_id", "account_name", "amount", "risk_score",
    )


def normalised_name(names: F.Column) -> F.Column:
    """Trimmed, inner white space collapsed to one blank, then Unicode NFC.

    Spark has no built-in Unicode normalisation, so this one step is an Arrow-batched
    pandas function; it runs on account names only.
    """

    @F.pandas_udf(T.StringType())
    def normalise(values: pd.Series) -> pd.Series:
        def one(s):
            if s is None:
                return None
            return unicodedata.normalize("NFC", " ".join(s.split()))

        return values.map(one)

    return normalise(names)


def name_normalised_matching(latest_accts: DataFrame, latest_txns: DataFrame) -> DataFrame:
    """Accounts whose current name is not in normal form, with how many transactions get it."""
    named = latest_accts.filter(F.col("account_name").isNotNull()).select(
        "account_id", "account_name", normalised_name(F.col("account_name")).alias("normalised_name")
    ).filter(F.col("account_name") != F.col("normalised_name"))
    carried = latest_txns.groupBy("account_id").agg(F.count(F.lit(1)).alias("affected"))
    return named.join(carried, "account_id", "left").select(
        "account_id", "account_name", "normalised_name", F.coalesce("affected", F.lit(0)).alias("affected")
    )


def late_account_repairs(ok_txns: DataFrame, ok_accts: DataFrame) -> DataFrame:
    """Transactions first seen before any record of their account, and the wait for it."""
    first = (
        ok_txns.groupBy("transaction_id")
        .agg(
            F.max_by("account_id", F.struct("ingest_time", "msg_partition", "msg_offset")).alias("account_id"),
            F.min("ingest_time").alias("first_seen"),
        )
        .filter(F.col("account_id").isNotNull())
    )
    seen = ok_accts.groupBy("account_id").agg(F.min("ingest_time").alias("account_seen"))
    joined = balanced_left_join(first, seen, "account_id", "transaction_id")
    wait = (F.unix_micros("account_seen") - F.unix_micros("first_seen")) / F.lit(1_000_000.0)
    return joined.filter(F.col("account_seen").isNull() | (F.col("account_seen") > F.col("first_seen"))).select(
        "transaction_id", "account_id", "first_seen", "account_seen", wait.alias("wait_seconds")
    )


def rule_change_impact(latest_txns: DataFrame, current_score: Column, proposed_score: Column, cap: int = 100) -> DataFrame:
    """How many transactions move between two scores, before the cap, when the rule set changes.

    One row per (current_score, proposed_score) pair present, with the number of
    transactions and of those crossing the high-risk line of 50 in either direction.
    """
    scored = latest_txns.select(
        risk_cap(current_score, cap).alias("current_score"),
        risk_cap(proposed_score, cap).alias("proposed_score"),
    )
    crosses = (F.col("current_score") >= 50) != (F.col("proposed_score") >= 50)
    return scored.groupBy("current_score", "proposed_score").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(crosses, 1)).alias("crossing_high_risk"),
    )
