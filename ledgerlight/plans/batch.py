"""Batch jobs over the captured topic logs and stored tables.

Every function takes ``(spark, tables_dir, ...)`` and returns a lazy DataFrame;
nothing is collected.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight import session
from ledgerlight.functions.decode import ACCOUNT_FIELDS, TRANSACTION_FIELDS
from ledgerlight.functions.scoring import holding_rules, points_of, raw_score, rules_of
from ledgerlight.operators import (
    arrival, behaviour, changes, checks, dashboard, metrics, payloads, pseudonyms, reports, retention, splitting, versions,
)
from ledgerlight.operators import attribution as attr
from ledgerlight.plans.inputs import ACCOUNT_LOG, ACCOUNT_TABLE, TXN_LOG, Inputs
from ledgerlight.sinks import messages
from ledgerlight.sinks import tables as sink_tables
from ledgerlight.sources.generate import as_message_log, generate_accounts
from ledgerlight.sources.load_test import transactions_on
from ledgerlight.sources.topics import ACCOUNTS_TOPIC, RECORD_KEY, TRANSACTIONS_TOPIC, distinct_records, read_log

DECODED_TXN_COLUMNS = ["msg_partition", "msg_offset", "ingest_time", *TRANSACTION_FIELDS, "status"]
DECODED_ACCT_COLUMNS = ["msg_partition", "msg_offset", "ingest_time", *ACCOUNT_FIELDS, "status"]


def attributed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scored, account-named row per transaction over both complete logs (lazy)."""
    inp = Inputs(spark, tables_dir)
    return attr.attribution(inp.transaction_rows, inp.account_rows_decoded)


def run_attribution_batch(spark: SparkSession, tables_dir: str, destination: str | None = None) -> dict[str, str]:
    """The enrichment job in batch form: set bad records aside, then write the result.

    Writes into a new folder under ``destination`` (default: a new folder of this run
    under the session's shared folder) the quarantine table and its counts per reason
    (``write_quarantine``) and ``attributed``, one row per transaction_id. Returns the
    written paths by table name.
    """
    inp = Inputs(spark, tables_dir)
    session.shared_dir(spark)
    folder = sink_tables.new_load_folder(destination or session.run_folder(spark, "attribution-batch"))
    # Each log is decoded once: the typed rows (raw bytes kept only where a record is
    # bad) are saved in the shared checkpoint folder, and both outputs read that copy.
    txns = _computed_once(_bytes_if_bad(inp.transaction_rows))
    accts = _computed_once(_bytes_if_bad(inp.account_rows_decoded))
    paths = _write_quarantine_of(spark, _quarantine_of(txns, accts), folder)
    paths["attributed"] = sink_tables.write_table(attr.attribution(txns, accts), folder, "attributed")
    return paths


def _bytes_if_bad(decoded: DataFrame) -> DataFrame:
    """Decoded log rows with the raw payload dropped from ok records, which no longer need it."""
    return decoded.withColumn("value", F.when(F.col("status") != "ok", F.col("value")))


def _quarantine_of(txns: DataFrame, accts: DataFrame) -> DataFrame:
    """Bad records of both decoded logs, captured copies removed (copies are identical rows)."""
    cols = ["topic", "msg_partition", "msg_offset", "ingest_time", "value", "status"]
    return checks.quarantine(txns.select(*cols).unionByName(accts.select(*cols))).distinct()


def attribution_batch(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Run the batch job and return its result table as stored."""
    paths = run_attribution_batch(spark, tables_dir, destination)
    return spark.read.parquet(paths["attributed"])


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields and parse status for every distinct transactions record."""
    return Inputs(spark, tables_dir).transactions.select(*DECODED_TXN_COLUMNS)


def decode_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields and parse status for every distinct accounts record."""
    return Inputs(spark, tables_dir).accounts.select(*DECODED_ACCT_COLUMNS)


def latest_transaction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last ok record of each transaction_id, with record count and ingest span."""
    return versions.latest_transaction_versions(Inputs(spark, tables_dir).transactions)


def latest_account_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each account: its last ok record on the accounts topic."""
    return versions.latest_account_versions(Inputs(spark, tables_dir).accounts)


def enrich_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ok transaction record with every ok record of its account, before collapsing."""
    inp = Inputs(spark, tables_dir)
    return attr.enrich_left_join(inp.transactions, inp.accounts)


def point_in_time_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with its account as known when it occurred, without hindsight."""
    inp = Inputs(spark, tables_dir)
    return attr.point_in_time_attribution(inp.transaction_rows, inp.account_rows_decoded)


def conform_to_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution rows in the database table's column order and types."""
    return attr.conform_to_sink(attributed(spark, tables_dir))


# --- quarantine and bulk checks -------------------------------------------------

def _both_decoded(inp: Inputs) -> DataFrame:
    cols = ["topic", "msg_partition", "msg_offset", "ingest_time", "value", "status"]
    return inp.transactions.select(*cols).unionByName(inp.accounts.select(*cols))


def bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of either topic that cannot be decoded into a valid row, with the reason (lazy)."""
    return checks.quarantine(_both_decoded(Inputs(spark, tables_dir)))


def write_quarantine(spark: SparkSession, tables_dir: str, folder: str) -> dict[str, str]:
    """Write the bad records to their own table in ``folder``, then their counts per
    topic and reason beside it.

    The counts are read from the written quarantine table, which is small, so the
    logs are decoded once for both. Returns the paths of ``quarantine`` and
    ``quarantine_counts``.
    """
    return _write_quarantine_of(spark, bad_records(spark, tables_dir), folder)


def _write_quarantine_of(spark: SparkSession, bad: DataFrame, folder: str) -> dict[str, str]:
    quarantine = sink_tables.write_table(bad, folder, "quarantine")
    counts = spark.read.parquet(quarantine).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))
    return {"quarantine": quarantine, "quarantine_counts": sink_tables.write_table(counts, folder, "quarantine_counts")}


def quarantine_bad_records(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Set bad records aside in their own table (with counts per reason beside it) and
    return the table as stored."""
    folder = sink_tables.new_load_folder(destination or session.run_folder(spark, "quarantine"))
    return spark.read.parquet(write_quarantine(spark, tables_dir, folder)["quarantine"])


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records missing a value the stored tables require."""
    inp = Inputs(spark, tables_dir)
    return checks.check_not_null(inp.transactions, checks.TRANSACTION_REQUIRED).unionByName(
        checks.check_not_null(inp.accounts, checks.ACCOUNT_REQUIRED)
    )


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys in more than one record of a topic, with the number of distinct payloads."""
    return _duplicate_keys(Inputs(spark, tables_dir))


def _duplicate_keys(inp: Inputs) -> DataFrame:
    return checks.duplicate_keys(inp.transactions, "transaction_id", TRANSACTIONS_TOPIC).unionByName(
        checks.duplicate_keys(inp.accounts, "account_id", ACCOUNTS_TOPIC)
    )


def check_orphan_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose account is missing from the topic or the stored table."""
    return _orphan_accounts(Inputs(spark, tables_dir))


def _orphan_accounts(inp: Inputs) -> DataFrame:
    return checks.orphan_accounts(
        versions.latest_transactions(inp.transaction_rows, ["account_id"]),
        versions.latest_accounts(inp.account_rows_decoded, ["account_name"]),
        inp.account_rows,
    )


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded values the database column types would refuse."""
    inp = Inputs(spark, tables_dir)
    return checks.check_domains(inp.transactions, "transactions").unionByName(
        checks.check_domains(inp.accounts, "accounts")
    )


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every fault found by decoding and the bulk checks, one row per
    (topic, check, detail) with a positive count.

    Decode status, required columns and domains are record-level and come from one
    pass per log (``checks.record_faults``); duplicates and orphans are grouped and
    joined on their keys as in their own checks.
    """
    return _integrity_report(Inputs(spark, tables_dir))


def _integrity_report(inp: Inputs) -> DataFrame:
    per_record = (
        checks.record_faults(inp.transactions, checks.TRANSACTION_REQUIRED, "transactions")
        .unionByName(checks.record_faults(inp.accounts, checks.ACCOUNT_REQUIRED, "accounts"))
        .groupBy("topic", "check", "detail")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    duplicate = (
        _duplicate_keys(inp)
        .groupBy("topic", F.when(F.col("distinct_payloads") > 1, "changed").otherwise("resend").alias("detail"))
        .agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("check", F.lit("duplicate"))
    )
    orphans = _orphan_accounts(inp)
    orphan = orphans.agg(
        F.count(F.when(~F.col("in_topic"), 1)).alias("topic_count"),
        F.count(F.when(~F.col("in_table"), 1)).alias("table_count"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("topic").alias("detail"), F.col("topic_count").alias("violations")),
                F.struct(F.lit("table").alias("detail"), F.col("table_count").alias("violations")),
            )
        ).alias("_o")
    ).select(
        F.lit(TRANSACTIONS_TOPIC).alias("topic"), "_o.detail", "_o.violations", F.lit("orphan").alias("check")
    )
    report = per_record.unionByName(duplicate).unionByName(orphan)
    return report.filter(F.col("violations") > 0).select("topic", "check", "detail", "violations")


def integrity_summary(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Load the base tables with the integrity report beside them; the report as stored."""
    paths = load_base_tables(spark, tables_dir, destination)
    return spark.read.parquet(paths["integrity_summary"])


def reconcile_accounts_topic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the accounts topic and the stored accounts table disagree."""
    inp = Inputs(spark, tables_dir)
    return checks.reconcile(versions.latest_accounts(inp.account_rows_decoded), inp.account_rows)


def _computed_once(df: DataFrame) -> DataFrame:
    """``df`` saved to the session's shared checkpoint folder, so that several outputs
    (the valid and rejected halves of a load, the quarantine and the result of the
    batch job) read one computed copy instead of decoding and joining again."""
    return df.checkpoint(eager=True)


def _decoded_once(inp: Inputs) -> Inputs:
    """The same inputs with both logs decoded into tables of this run, for jobs that read them many times.

    Stored are distinct records, which serve results that allow for copies just as well.
    """
    folder = session.run_folder(inp.spark, "decoded")
    inp.transactions = inp.transaction_rows = inp.spark.read.parquet(sink_tables.write_table(inp.transactions, folder, "transactions"))
    inp.accounts = inp.account_rows_decoded = inp.spark.read.parquet(sink_tables.write_table(inp.accounts, folder, "accounts"))
    return inp


def load_base_tables(spark: SparkSession, tables_dir: str, destination: str | None = None,
                     with_transactions: bool = True, with_report: bool = True) -> dict[str, str]:
    """Load the topics into the stored tables, accounts first, with rejects beside them;
    ``with_report`` also writes the integrity report (``integrity_report``) beside them.
    Transactions reference the accounts table as stored.

    Every table is replaced as a whole, so a rerun over the same input leaves the same
    tables. Returns the written paths by table name.
    """
    inp = Inputs(spark, tables_dir)
    session.shared_dir(spark)
    if with_report:
        inp = _decoded_once(inp)
    folder = sink_tables.new_load_folder(destination or session.run_folder(spark, "load"))
    accounts, account_rejects = checks.load_accounts(inp.accounts, stage=_computed_once)
    paths = {
        "accounts": sink_tables.write_table(accounts, folder, "accounts"),
        "account_rejects": sink_tables.write_table(account_rejects, folder, "account_rejects"),
    }
    if with_transactions:
        stored_accounts = spark.read.parquet(paths["accounts"])
        transactions, txn_rejects = checks.load_transactions(
            versions.latest_transactions(inp.transaction_rows), stored_accounts, stage=_computed_once
        )
        paths["transactions"] = sink_tables.write_table(transactions, folder, "transactions")
        paths["transaction_rejects"] = sink_tables.write_table(txn_rejects, folder, "transaction_rejects")
    if with_report:
        paths["integrity_summary"] = sink_tables.write_table(_integrity_report(inp), folder, "integrity_summary")
    return paths


def load_accounts_table(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """The accounts table as loaded from the topic: latest valid record per account."""
    paths = load_base_tables(spark, tables_dir, destination, with_transactions=False, with_report=False)
    return spark.read.parquet(paths["accounts"])


def load_transactions_table(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """The transactions table as loaded from the topic, after the accounts table."""
    paths = load_base_tables(spark, tables_dir, destination, with_report=False)
    return spark.read.parquet(paths["transactions"])


# --- histories and arrival ------------------------------------------------------

def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every account version on the accounts topic.

    A captured copy equals its predecessor, so it never starts a version; the log
    is read with copies, saving the shuffle that removes them.
    """
    return versions.account_history(Inputs(spark, tables_dir).account_rows_decoded)


def transaction_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence of statuses each transaction went through.

    A captured copy repeats its predecessor's status and is dropped as a repeat,
    so the log is read with copies, saving the shuffle that removes them.
    """
    return versions.transaction_status_history(Inputs(spark, tables_dir).transaction_rows)


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each status change happens across resent records."""
    return reports.status_transition_counts(transaction_status_history(spark, tables_dir))


def late_account_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose account arrived after them, and how long each waited."""
    inp = Inputs(spark, tables_dir)
    return reports.late_account_repairs(versions.ok_records(inp.transaction_rows), versions.ok_records(inp.account_rows_decoded))


def late_transactions(spark: SparkSession, tables_dir: str, delay_seconds: int = 15) -> DataFrame:
    """Records 15 s or more behind the greatest event time already seen."""
    inp = Inputs(spark, tables_dir)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return arrival.late_records(versions.ok_records(inp.transactions), delay_seconds, slices)


def delivery_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each topic is redelivered."""
    inp = Inputs(spark, tables_dir)
    return arrival.redelivery(inp.txn_log, inp.transactions, "transaction_id", TRANSACTIONS_TOPIC).unionByName(
        arrival.redelivery(inp.account_log, inp.accounts, "account_id", ACCOUNTS_TOPIC)
    )


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, bytes, offsets and time range per topic partition."""
    inp = Inputs(spark, tables_dir)
    log = inp.txn_log.unionByName(inp.account_log)
    return metrics.partition_profile(log, distinct_records(inp.txn_log).unionByName(distinct_records(inp.account_log)))


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types that the messages of each topic carry, declared or not."""
    inp = Inputs(spark, tables_dir)
    return payloads.field_profile(inp.transactions, TRANSACTIONS_TOPIC, TRANSACTION_FIELDS).unionByName(
        payloads.field_profile(inp.accounts, ACCOUNTS_TOPIC, ACCOUNT_FIELDS)
    )


# --- scoring ----------------------------------------------------------------------

def _latest_txns(inp: Inputs, columns: Sequence[str] | None = None) -> DataFrame:
    return versions.latest_transactions(inp.transaction_rows, columns)


def score_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of each default rule and the capped score for every latest transaction."""
    return reports.score_breakdown(_latest_txns(Inputs(spark, tables_dir)))


def account_behaviour_features(
    spark: SparkSession, tables_dir: str, short_seconds: float = 3600, long_seconds: float = 86400
) -> DataFrame:
    """Each transaction against its account's own past: bursts, sums, usual amount, idle time."""
    latest = _latest_txns(Inputs(spark, tables_dir))
    used = latest.select("transaction_id", "account_id", "datetime_occured", "amount", "currency")
    return behaviour.behaviour_features(_computed_once(used), short_seconds, long_seconds)


def score_with_cap(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    """Uncapped and capped score under a configurable cap."""
    return reports.score_with_cap(_latest_txns(Inputs(spark, tables_dir)), cap)


def score_with_rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score with the active rules of the rule table."""
    inp = Inputs(spark, tables_dir)
    return reports.score_with_rules(_latest_txns(inp), inp.score_rules.filter("active"))


def rule_change_impact(spark: SparkSession, tables_dir: str, proposed: list | None = None) -> DataFrame:
    """Score shifts between the active rules and a proposed rule set.

    By default the proposal is the rule table with every rule switched on, which
    shows what enabling the dormant rules would do.
    """
    inp = Inputs(spark, tables_dir)
    latest = _latest_txns(inp).withColumns({"_active": rules_of(inp.score_rules.filter("active")), "_all": rules_of(inp.score_rules)})
    current, every = (points_of(holding_rules(F.col(name), TRANSACTION_FIELDS)) for name in ("_active", "_all"))
    return reports.rule_change_impact(latest, current, every if proposed is None else raw_score(proposed))


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each rule fires, per day of event time."""
    return reports.rule_hit_counts(_latest_txns(Inputs(spark, tables_dir)))


# --- reports over the attribution result --------------------------------------------

def risk_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched transactions at each risk score, by currency."""
    return reports.risk_score_distribution(attributed(spark, tables_dir))


def account_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity, amounts and risk per account."""
    inp = Inputs(spark, tables_dir)
    return reports.account_risk_summary(_latest_txns(inp), versions.latest_accounts(inp.account_rows_decoded, ["account_name"]))


def top_accounts_by_volume(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k busiest accounts by number of transactions."""
    inp = Inputs(spark, tables_dir)
    return reports.top_accounts_by_volume(
        _latest_txns(inp, ["account_id"]), versions.latest_accounts(inp.account_rows_decoded, ["account_name"]), k
    )


def daily_volume_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and value per currency, type and status."""
    return reports.daily_volume_by_currency(_latest_txns(Inputs(spark, tables_dir)))


def approx_active_accounts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct accounts transacting each day."""
    return reports.approx_active_accounts_per_day(_latest_txns(Inputs(spark, tables_dir)))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount percentiles per currency and type."""
    return reports.approx_amount_quantiles(_latest_txns(Inputs(spark, tables_dir)))


def account_type_risk_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk by the owner's account type, unmatched transactions included."""
    inp = Inputs(spark, tables_dir)
    return reports.account_type_risk_mix(attr.attribution_with_account(inp.transaction_rows, inp.account_rows_decoded))


def pending_backlog(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Transactions still Pending, with their age at ``as_of`` (default: the last arrival)."""
    inp = Inputs(spark, tables_dir)
    moment = inp.txn_log.select(F.max("ingest_time")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    return reports.pending_backlog(_latest_txns(inp), moment)


def unmatched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows still without an account name, and why."""
    inp = Inputs(spark, tables_dir)
    return reports.unmatched_transactions(_latest_txns(inp), versions.latest_accounts(inp.account_rows_decoded))


def latest_transactions(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n newest enriched transactions by event time."""
    inp = Inputs(spark, tables_dir)
    return reports.latest_transactions(_latest_txns(inp), versions.latest_accounts(inp.account_rows_decoded), n)


def name_normalised_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose names are not in normal form, and how many result rows carry them."""
    inp = Inputs(spark, tables_dir)
    return reports.name_normalised_matching(
        versions.latest_accounts(inp.account_rows_decoded, ["account_name"]), _latest_txns(inp, ["account_id"])
    )


# --- monitoring -------------------------------------------------------------------

def bytes_consumed_running(spark: SparkSession, tables_dir: str, every: str = "1 minute") -> DataFrame:
    """Running total of payload bytes read from each topic, per minute of broker time."""
    inp = Inputs(spark, tables_dir)
    records = distinct_records(inp.txn_log).unionByName(distinct_records(inp.account_log))
    return metrics.bytes_consumed_running(records, every)


def event_time_lag(spark: SparkSession, tables_dir: str, every: str = "1 minute") -> DataFrame:
    """How far arrival trails the event time, per minute of broker time."""
    return metrics.event_time_lag(versions.ok_records(Inputs(spark, tables_dir).transactions), every)


def stage_throughput(spark: SparkSession, tables_dir: str, every: str = "1 minute") -> DataFrame:
    """Bytes in and out per second of each task, per minute."""
    return metrics.stage_throughput(Inputs(spark, tables_dir).metric_samples, every)


def counter_rate(spark: SparkSession, tables_dir: str, over_seconds: int = 300) -> DataFrame:
    """Per-second growth of every counter over a trailing window, robust to resets."""
    return metrics.counter_rate(Inputs(spark, tables_dir).metric_samples, over_seconds)


def gc_overhead(spark: SparkSession, tables_dir: str, over_seconds: int = 300) -> DataFrame:
    """Share of time each host spends in garbage collection."""
    return metrics.gc_overhead(Inputs(spark, tables_dir).metric_samples, over_seconds)


def series_summary(spark: SparkSession, tables_dir: str, metric: str | None = None, start=None, end=None) -> DataFrame:
    """Minimum, maximum, mean and current value of every series."""
    return metrics.series_summary(Inputs(spark, tables_dir).metric_samples, metric, start, end)


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point where a counter or uptime series falls back."""
    return metrics.counter_resets(Inputs(spark, tables_dir).metric_samples)


def scrape_gaps(spark: SparkSession, tables_dir: str, max_gap_seconds: float = 10.0) -> DataFrame:
    """Stretches where a series was not scraped for longer than two intervals."""
    return metrics.scrape_gaps(Inputs(spark, tables_dir).metric_samples, max_gap_seconds)


# --- change history, messages and the dashboard -------------------------------------

def attribution_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revisions each result row goes through as records of both topics arrive."""
    inp = Inputs(spark, tables_dir)
    return changes.attribution_changes(versions.ok_records(inp.transactions), versions.ok_records(inp.accounts))


def publish_accounts(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Encode stored accounts as accounts-topic messages, write them, and read them back."""
    inp = Inputs(spark, tables_dir)
    folder = destination or f"{session.run_folder(spark, 'publish-accounts')}/messages"
    written = messages.publish(messages.account_messages(inp.account_rows), folder, ACCOUNTS_TOPIC)
    return messages.read_published(spark, written, "account_id")


def republish_clean_transactions(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Re-emit the latest valid version of every transaction as canonical messages."""
    inp = Inputs(spark, tables_dir)
    folder = destination or f"{session.run_folder(spark, 'republish-transactions')}/messages"
    written = messages.publish(messages.transaction_messages(_latest_txns(inp)), folder, TRANSACTIONS_TOPIC)
    return messages.read_published(spark, written, "transaction_id")


def monitoring_dashboard(spark: SparkSession, tables_dir: str, every: str = "1 minute") -> DataFrame:
    """All dashboard panels over one time axis, as (panel, series, window_start, value)."""
    inp = Inputs(spark, tables_dir)
    return dashboard.panels(
        inp.metric_samples,
        distinct_records(inp.txn_log).unionByName(distinct_records(inp.account_log)),
        versions.ok_records(inp.transactions),
        every,
    )


def split_amounts(spark: SparkSession, tables_dir: str, threshold: int = 1000, span_seconds: float = 86400) -> DataFrame:
    """Accounts that split a sum over the amount rule's threshold into small transactions within a day."""
    return splitting.split_amounts(attributed(spark, tables_dir), threshold, span_seconds)


def transaction_retention_impact(
    spark: SparkSession, tables_dir: str, retentions: Sequence[int] = (60, 3600, 86400, 7 * 86400)
) -> DataFrame:
    """What the continuous join would hold and miss if it forgot transactions after so many seconds."""
    inp = Inputs(spark, tables_dir)
    # The report reads the records several times, but few of their fields, so these are stored once.
    needed = versions.ok_records(inp.transaction_rows).select("transaction_id", "account_id", *versions.RECORD_COLUMNS, "status")
    stored = sink_tables.write_table(needed, session.run_folder(spark, "retention"), "transactions")
    return retention.retention_impact(spark.read.parquet(stored), inp.account_rows_decoded, retentions)


# --- copies for trials ----------------------------------------------------------

def pseudonymised_logs(
    spark: SparkSession, tables_dir: str, secret: str | None = None, destination: str | None = None
) -> DataFrame:
    """Copy both logs without personal data, for use outside the bank; returns the records of the copy.

    The copy is a folder of tables, under the same names, that every job over the logs can read. The
    secret is not stored; without one, a random secret is used and forgotten.
    """
    inp = Inputs(spark, tables_dir)
    folder = sink_tables.new_load_folder(destination or session.run_folder(spark, "pseudonymised"))
    key = secret or secrets.token_hex(32)
    copies = [
        read_log(spark, sink_tables.write_table(pseudonyms.pseudonymised(log, key), folder, f"{name}.parquet"))
        for name, log in ((ACCOUNT_LOG, inp.accounts), (TXN_LOG, inp.transactions))
    ]
    return copies[0].unionByName(copies[1])


def load_test_bank(
    spark: SparkSession, tables_dir: str, seed: int = 0, factor: float = 2, new_accounts: int = 100,
    per_second: float = 1, start: str = "2026-04-01 00:00:00", destination: str | None = None,
) -> DataFrame:
    """Fill a test bank with ``factor`` times as many transactions as there are records today.

    They fall on the stored accounts and ``new_accounts`` generated ones alike. Accounts are stored before
    transactions, as tables and then as topic messages, in one folder that every job can read.
    Returns the stored transactions.
    """
    inp = Inputs(spark, tables_dir)
    folder = sink_tables.new_load_folder(destination or session.run_folder(spark, "test-bank"))
    everyone = inp.account_rows.select(*ACCOUNT_FIELDS).unionByName(generate_accounts(spark, new_accounts, seed))
    accounts = spark.read.parquet(sink_tables.write_table(everyone, folder, f"{ACCOUNT_TABLE}.parquet"))
    n = int(factor * inp.txn_log.select(*RECORD_KEY).distinct().count())
    generated = transactions_on(accounts, n, seed, start, per_second)
    transactions = spark.read.parquet(sink_tables.write_table(generated, folder, "transactions.parquet"))
    sink_tables.write_table(as_message_log(accounts, ACCOUNTS_TOPIC, at=start), folder, f"{ACCOUNT_LOG}.parquet")
    sink_tables.write_table(as_message_log(transactions.drop("seq"), TRANSACTIONS_TOPIC), folder, f"{TXN_LOG}.parquet")
    return transactions
