from collections import Counter

from pyspark.sql import functions as F

from ledgerlight.operators.attribution import attribution
from ledgerlight.operators.joins import hot_keys, salted_sides
from ledgerlight.operators.versions import decoded_accounts, decoded_transactions, latest_accounts, latest_transactions
from ledgerlight.sources.generate import account_id, as_message_log, generate_accounts, generate_transactions
from ledgerlight.sources.topics import read_log, spread_evenly


def _skewed_logs(spark):
    # Made-up data: one account receives a third of all transactions.
    accounts = generate_accounts(spark, 200, seed=5)
    txns = generate_transactions(spark, 6000, 200, seed=5).withColumn("_i", F.monotonically_increasing_id())
    hot = account_id(5, F.lit(0))
    txns = txns.withColumn("account_id", F.when(F.col("_i") % 3 == 0, hot).otherwise(F.col("account_id"))).drop("_i")
    hot_id = spark.range(1).select(hot).collect()[0][0]
    hot_rows = txns.filter(F.col("account_id") == hot_id).count()
    txn_log = as_message_log(txns, "bank_transactions", partitions=4)
    return txn_log, as_message_log(accounts, "accounts", partitions=2), hot_id, hot_rows


def test_hot_account_is_spread_over_buckets(spark):
    txn_log, acct_log, hot_id, hot_rows = _skewed_logs(spark)
    txns = latest_transactions(decoded_transactions(txn_log))
    accts = latest_accounts(decoded_accounts(acct_log), ["account_name"])
    fact, dim = salted_sides(txns, accts, "account_id", "transaction_id", 8)
    per_task = Counter((r.account_id, r._bucket) for r in fact.select("account_id", "_bucket").collect())
    hot_loads = [n for (k, _), n in per_task.items() if k == hot_id]
    assert hot_rows >= 2000 and len(hot_loads) >= 3 and max(hot_loads) < 6000 / 8 * 1.2
    copies = Counter(r.account_id for r in dim.select("account_id").collect())
    assert copies[hot_id] == len(hot_loads) and len(copies) == accts.count()


def test_copies_stay_near_the_number_of_accounts(spark):
    txn_log, acct_log, _, _ = _skewed_logs(spark)
    txns = latest_transactions(decoded_transactions(txn_log))
    accts = latest_accounts(decoded_accounts(acct_log), ["account_name"])
    _, dim = salted_sides(txns, accts, "account_id", "transaction_id", 1000)
    assert accts.count() < dim.count() <= accts.count() + 2 * 1000


def test_hot_keys_are_the_busiest_and_bounded(spark):
    txn_log, _, hot_id, _ = _skewed_logs(spark)
    txns = latest_transactions(decoded_transactions(txn_log))
    counts = Counter(r.account_id for r in txns.select("account_id").collect() if r.account_id is not None)
    total = txns.count()
    for buckets in (2, 8, 64):
        hot_list = [r.account_id for r in hot_keys(txns, "account_id", buckets).collect()]
        assert len(hot_list) == min(buckets, len(counts)) and len(set(hot_list)) == len(hot_list)
        assert {k for k, n in counts.items() if n * buckets > total} <= set(hot_list)
        least_listed = min(counts[k] for k in hot_list)
        assert all(n <= least_listed for k, n in counts.items() if k not in hot_list)
    assert hot_id in [r.account_id for r in hot_keys(txns, "account_id", 1).collect()]


def test_skewed_attribution_is_whole(spark):
    txn_log, acct_log, hot_id, hot_rows = _skewed_logs(spark)
    rows = attribution(decoded_transactions(txn_log), decoded_accounts(acct_log)).collect()
    assert len(rows) == 6000 and len({r.transaction_id for r in rows}) == 6000
    assert sum(r.account_id == hot_id for r in rows) == hot_rows
    assert all(r.account_name is not None for r in rows)


def test_log_in_one_row_group_is_spread_over_tasks(spark, tmp_path):
    # Made-up data: one row group, cut by the scan into more tasks than cores, of which one gets all rows.
    accounts = as_message_log(generate_accounts(spark, 4000, seed=5), "accounts", partitions=2)
    accounts.coalesce(1).write.parquet(f"{tmp_path}/one")
    accounts.repartition(4).write.parquet(f"{tmp_path}/even")
    trial = {"spark.sql.files.maxPartitionBytes": "16k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in trial}
    try:
        for name, value in trial.items():
            spark.conf.set(name, value)
        stored = read_log(spark, f"{tmp_path}/one")
        assert stored.rdd.getNumPartitions() > 4
        assert stored.select(F.spark_partition_id()).distinct().count() == 1
        spread = spread_evenly(stored)
        shares = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
        assert len(shares) >= 4 and max(shares) < 4000 / 2
        assert sorted(spread.collect()) == sorted(stored.collect())
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    even = read_log(spark, f"{tmp_path}/even")
    assert spread_evenly(even) is even
