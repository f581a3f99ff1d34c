"""Additive risk rules.

A rule awards points when its test holds; the score is the capped sum. A NULL
input makes only its own rule false, so the score is never NULL. Comparisons are
exact: ``>`` is strict and numeric, ``=`` is case- and blank-sensitive text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    name: str
    field: str
    op: str  # ">" numeric strict, or "=" exact text
    operand: str
    points: int

    def holds(self) -> Column:
        field = F.col(self.field)
        if self.op == ">":
            wide = T.DecimalType(38, 10)
            test = field.try_cast(wide) > F.lit(self.operand).try_cast(wide)
        elif self.op == "=":
            test = field.cast("string") == F.lit(self.operand)
        else:
            raise ValueError(f"unsupported rule operator {self.op!r}")
        return F.coalesce(test, F.lit(False))

    def points_column(self) -> Column:
        return F.when(self.holds(), F.lit(self.points)).otherwise(F.lit(0))


# The job's three default rules (amount above 1000 gives 30, a withdrawal 20, a
# failed status 25) and its cap of 100.
DEFAULT_RULES = (
    Rule("high_amount", "amount", ">", "1000", 30),
    Rule("withdrawal", "transaction_type", "=", "Withdrawal", 20),
    Rule("failed", "transaction_status", "=", "Failed", 25),
)
DEFAULT_CAP = 100


def rule_high_amount(threshold: str = "1000", points: int = 30) -> Column:
    return Rule("high_amount", "amount", ">", threshold, points).points_column()


def rule_withdrawal(points: int = 20) -> Column:
    return Rule("withdrawal", "transaction_type", "=", "Withdrawal", points).points_column()


def rule_failed(points: int = 25) -> Column:
    return Rule("failed", "transaction_status", "=", "Failed", points).points_column()


# Above this many rules, one nested addition each would overflow the planner's stack.
LONG_RULE_TABLE = 100


def raw_score(rules=DEFAULT_RULES) -> Column:
    points = [rule.points_column() for rule in rules]
    if len(points) > LONG_RULE_TABLE:
        return F.aggregate(F.array(*points), F.lit(0), lambda total, one: total + one).cast("int")
    total = F.lit(0)
    for one in points:
        total = total + one
    return total.cast("int")


def risk_cap(score: Column, cap: int = DEFAULT_CAP) -> Column:
    return F.least(score, F.lit(cap)).cast("int")


def risk_score(rules=DEFAULT_RULES, cap: int = DEFAULT_CAP) -> Column:
    """The capped additive score as one column expression."""
    return risk_cap(raw_score(rules), cap)


def with_risk_score(df: DataFrame, rules=DEFAULT_RULES, cap: int = DEFAULT_CAP) -> DataFrame:
    return df.withColumn("risk_score", risk_score(rules, cap))


def holding_rule_names(rules) -> Column:
    """Names of the rules that hold, in the given order."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(r.holds(), F.lit(r.name)) for r in rules]))


def rules_of(rule_table: DataFrame) -> Column:
    """The rows of a rule table as one array in ``rule_id`` order, to be added to another table as a column."""
    rule = F.struct("rule_id", "rule_name", "field", "op", "operand", "points")
    return rule_table.select(F.array_sort(F.collect_list(rule))).scalar()


def holding_rules(rules: Column, fields: list[str]) -> Column:
    """Those of ``rules_of`` a table that hold for a row with the given fields.

    A rule on a field that is NULL, or not among them, does not hold.
    """
    values = F.create_map(*[part for name in fields for part in (F.lit(name), F.col(name).cast("string"))])
    wide = T.DecimalType(38, 10)

    def holds(rule: Column) -> Column:
        value = values[rule["field"]]
        unknown = F.raise_error(F.concat(F.lit("unsupported rule operator "), rule["op"])).cast("boolean")
        test = (
            F.when(rule["op"] == ">", value.try_cast(wide) > rule["operand"].try_cast(wide))
            .when(rule["op"] == "=", value == rule["operand"])
            .otherwise(unknown)
        )
        return F.coalesce(test, F.lit(False))

    return F.filter(rules, holds)


def points_of(rules: Column) -> Column:
    """The sum of the points of an array of rules."""
    return F.aggregate(rules, F.lit(0), lambda total, rule: total + rule["points"].cast("int"))
