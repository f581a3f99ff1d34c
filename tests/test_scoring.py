from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.functions.scoring import DEFAULT_RULES, Rule, holding_rule_names, holding_rules, points_of, raw_score, risk_score, rules_of

SCHEMA = T.StructType(
    [
        T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_status", T.StringType()),
    ]
)

CASES = [
    ("1000.00", "Deposit", "Completed", 0),
    ("1000.01", "Deposit", "Completed", 30),
    ("10.00", "Withdrawal", "Pending", 20),
    ("10.00", "Transfer", "Failed", 25),
    ("10.00", "Withdrawal", "Failed", 45),
    ("500000.00", "Withdrawal", "Completed", 50),
    ("500000.00", "Deposit", "Failed", 55),
    ("500000.00", "Withdrawal", "Failed", 75),
    ("-5000.00", "Deposit", "Completed", 0),
    ("10.00", "withdrawal", "FAILED", 0),
    (None, None, None, 0),
    (None, "Withdrawal", "Failed", 45),
    ("10.00", " Withdrawal", "Failed ", 0),
]


def _frame(spark):
    rows = [(Decimal(a) if a else None, t, s) for a, t, s, _ in CASES]
    return spark.createDataFrame(rows, SCHEMA)


def test_default_rules(spark):
    got = [r.s for r in _frame(spark).select(risk_score().alias("s")).collect()]
    assert got == [c[3] for c in CASES]


def test_cap_sixty_turns_75_into_60(spark):
    got = [r.s for r in _frame(spark).select(risk_score(cap=60).alias("s")).collect()]
    assert got == [min(c[3], 60) for c in CASES]
    raw = [r.s for r in _frame(spark).select(raw_score().alias("s")).collect()]
    assert raw == [c[3] for c in CASES]


def test_rules_as_data_and_names(spark):
    rules = [Rule("failed", "transaction_status", "=", "Failed", 25), Rule("big", "amount", ">", "100", 5)]
    got = _frame(spark).select(risk_score(rules).alias("s"), holding_rule_names(rules).alias("n")).collect()
    assert got[6].s == 30 and got[6].n == ["failed", "big"]
    assert got[10].s == 0 and got[10].n == []


@pytest.mark.parametrize("rule", DEFAULT_RULES)
def test_score_is_never_null(spark, rule):
    got = _frame(spark).select(rule.points_column().alias("p")).collect()
    assert all(r.p is not None for r in got)


def test_rules_from_a_table(spark):
    rules = [
        (3, "late", "transaction_status", "=", "failed", 9), (2, "large", "amount", ">", "1e1", 60), (1, "exact", "currency", "=", " USD", 50),
        (4, "never", "colour", "=", "red", 7), (5, "odd", "currency", ">", "5", 1),
    ]
    table = spark.createDataFrame(rules, "rule_id long, rule_name string, field string, op string, operand string, points int")
    fields = ["amount", "currency", "transaction_status"]
    rows = spark.createDataFrame([("10.01", " USD", "Failed"), ("10.00", "USD", "failed"), (None, None, None), ("11", "6", "")], fields)
    held = rows.withColumn("rules", rules_of(table)).select(holding_rules(F.col("rules"), fields).alias("held"))
    got = held.select(F.transform("held", lambda r: r["rule_name"]).alias("names"), points_of(F.col("held")).alias("points")).collect()
    assert [(r.names, r.points) for r in got] == [(["exact", "large"], 110), (["late"], 9), ([], 0), (["large", "odd"], 61)]
    none = rows.withColumn("rules", rules_of(table.limit(0))).select(holding_rules(F.col("rules"), fields).alias("held"))
    assert {len(r.held) for r in none.collect()} == {0}
    unknown = rows.withColumn("rules", rules_of(table.withColumn("op", F.lit("<"))))
    with pytest.raises(Exception, match="unsupported rule operator <"):
        unknown.select(holding_rules(F.col("rules"), fields)).collect()
