"""Declarative dataset quality rules, evaluated with as few passes as possible.

All row-level rules of a ruleset run as one aggregation over the table; each uniqueness rule
adds one grouped count. Only the per-rule counts (one number per rule) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    rule_type: str  # complete, unique, in_set, greater_than
    column: str
    values: tuple = ()
    bound: float | None = None

    def __post_init__(self):
        if self.rule_type not in ("complete", "unique", "in_set", "greater_than"):
            raise ValueError(f"unknown rule type {self.rule_type!r}")


def complete(column: str) -> Rule:
    return Rule("complete", column)


def unique(column: str) -> Rule:
    return Rule("unique", column)


def in_set(column: str, values) -> Rule:
    return Rule("in_set", column, tuple(values))


def greater_than(column: str, bound: float) -> Rule:
    return Rule("greater_than", column, bound=bound)


def _failed_expr(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.rule_type == "complete":
        return F.count_if(c.isNull())
    if rule.rule_type == "in_set":
        return F.count_if(c.isNotNull() & ~c.isin(*rule.values))
    return F.count_if(c.isNotNull() & ~(c > F.lit(rule.bound)))


def failed_rows(table: DataFrame, rules: list[Rule]) -> list[int]:
    """Rows breaking each rule. ``unique`` counts rows whose non-null value repeats."""
    row_rules = [(i, r) for i, r in enumerate(rules) if r.rule_type != "unique"]
    counts = [0] * len(rules)
    if row_rules:
        res = table.agg(*[_failed_expr(r).alias(f"r{i}") for i, r in row_rules]).first()
        for i, _ in row_rules:
            counts[i] = int(res[f"r{i}"] or 0)
    for i, r in enumerate(rules):
        if r.rule_type == "unique":
            c = F.col(r.column)
            dup = table.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n")) \
                .where(F.col("n") > 1).agg(F.sum("n")).first()[0]
            counts[i] = int(dup or 0)
    return counts


RESULT_SCHEMA = T.StructType([
    T.StructField("rule_no", T.IntegerType()), T.StructField("rule_type", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("failed_rows", T.LongType()),
    T.StructField("passed", T.BooleanType()), T.StructField("score", T.DoubleType()),
])


def score_ruleset(spark: SparkSession, table: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: failures, pass flag and the share of rules passed."""
    counts = failed_rows(table, rules)
    passed = [c == 0 for c in counts]
    score = sum(passed) / len(rules) if rules else 1.0
    rows = [(i + 1, r.rule_type, r.column, counts[i], passed[i], float(score)) for i, r in enumerate(rules)]
    return spark.createDataFrame(rows, RESULT_SCHEMA)
