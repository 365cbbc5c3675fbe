"""Data-quality rules over the bank tables.

Every rule yields rows ``rule, table_name, column_name, violations``:

* nonpositive_amount, missing_email, null_balance: the bank's own three
  checks (amount <= 0; email NULL or exactly empty; balance NULL);
* duplicate_key: distinct non-NULL values of a declared primary or unique key
  stored in more than one row (values compare exactly);
* orphan_key: stored child rows whose non-NULL foreign key has no parent;
* required_column: NULLs in NOT NULL and primary-key columns;
* too_long: non-NULL text longer than its declared length, in code points.

All rules of all tables come from one scan per table: each row is expanded
into (rule, value) facts, and two aggregates (each combining partially
before its shuffle) count flag rows, repeated key values and child values
without a parent.  Orphan checks need no join: a parent table contributes
its key values as 'parent' facts under the reference's key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek import schemas


@dataclass(frozen=True, eq=False)
class Rule:
    rule: str
    table: str
    column: str
    kind: str                      # "flag", "duplicate" or "orphan"
    flag: Column | None = None     # for "flag" rules: the violating condition
    parent: tuple[str, str] | None = None   # for "orphan" rules


def _c(name: str) -> Column:
    return F.col(name)


def reference_rules() -> list[Rule]:
    """The bank's own three checks, in the order the gate applies them."""
    return [
        Rule("nonpositive_amount", "bank_transactions", "amount", "flag",
             flag=_c("amount") <= 0),
        Rule("missing_email", "account_holders", "email", "flag",
             flag=_c("email").isNull() | (_c("email") == "")),
        Rule("null_balance", "accounts", "balance", "flag", flag=_c("balance").isNull()),
    ]


def duplicate_rules() -> list[Rule]:
    return [Rule("duplicate_key", t, c, "duplicate") for t, c in schemas.UNIQUE_KEYS]


def orphan_rules() -> list[Rule]:
    return [Rule("orphan_key", t, c, "orphan", parent=(pt, pc))
            for t, c, pt, pc in schemas.FOREIGN_KEYS]


def required_rules() -> list[Rule]:
    return [Rule("required_column", t, c, "flag", flag=_c(c).isNull())
            for t, c in schemas.REQUIRED_COLUMNS]


def length_rules() -> list[Rule]:
    return [Rule("too_long", t, c, "flag", flag=F.length(_c(c)) > n)
            for t, c, n in schemas.LENGTH_BOUNDS]


def all_rules() -> list[Rule]:
    return (reference_rules() + duplicate_rules() + orphan_rules() + required_rules()
            + length_rules())


_KINDS = {"flag": 0, "key": 1, "child": 2, "parent": 3}


def _facts(table: str, df: DataFrame, rules: list[Rule], all_rules: list[Rule],
           index: dict[tuple[str, str, str], int]) -> DataFrame:
    """(rule, kind, number, text) facts of one table, from one scan.

    Flag rules give 1 for a violating row; key rules give the key value;
    a table that is the parent of a checked reference also gives its key
    values tagged 'parent' under that reference's rule.  Rules are small
    integers and values keep their own type, so little is hashed and shuffled.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}

    def value(column: str):
        if types.get(column) == "string":
            return F.lit(None).cast("bigint"), _c(column)
        return _c(column).cast("bigint"), F.lit(None).cast("string")

    items = []
    for r in rules:
        if r.kind == "flag":
            num, text, kind = F.when(r.flag, F.lit(1).cast("bigint")), F.lit(None).cast("string"), "flag"
        else:
            num, text = value(r.column)
            kind = "key" if r.kind == "duplicate" else "child"
        items.append((index[(r.rule, r.table, r.column)], kind, num, text))
    for r in all_rules:
        if r.kind == "orphan" and r.parent[0] == table:
            num, text = value(r.parent[1])
            items.append((index[(r.rule, r.table, r.column)], "parent", num, text))
    structs = [F.struct(F.lit(k).alias("rule_id"), F.lit(_KINDS[kind]).alias("kind"),
                        num.alias("num"), text.alias("text"))
               for k, kind, num, text in items]
    return (df.select(F.explode(F.array(*structs)).alias("f")).select("f.*")
            .where(F.col("num").isNotNull() | F.col("text").isNotNull()))


def evaluate(spark: SparkSession, tables: dict[str, DataFrame],
             rules: list[Rule]) -> DataFrame:
    """Count every rule's violations; rules with none report 0.

    One union of all tables' facts feeds two aggregates: per (rule, value)
    the number of violating or key rows and whether a parent holds the
    value, then per rule the violations: flag rows, key values seen more
    than once, or child rows whose value no parent holds.  Each table is
    scanned once and no join of the large tables is needed.
    """
    index = {(r.rule, r.table, r.column): i for i, r in enumerate(rules)}
    per_table: dict[str, list[Rule]] = {}
    for r in rules:
        per_table.setdefault(r.table, []).append(r)
        if r.kind == "orphan":
            per_table.setdefault(r.parent[0], [])
    facts = None
    for t, rs in per_table.items():
        f = _facts(t, tables[t], rs, rules, index)
        facts = f if facts is None else facts.unionByName(f)

    parent = F.lit(_KINDS["parent"])
    per_value = (facts.groupBy("rule_id", "num", "text")
                 .agg(F.count_if(F.col("kind") != parent).alias("n"),
                      F.max(F.col("kind") == parent).alias("has_parent"),
                      F.min("kind").alias("kind")))
    violation = (F.when(F.col("kind") == _KINDS["flag"], F.col("n"))
                 .when(F.col("kind") == _KINDS["key"], F.when(F.col("n") > 1, 1).otherwise(0))
                 .otherwise(F.when(F.col("has_parent"), 0).otherwise(F.col("n"))))
    counted = per_value.groupBy("rule_id").agg(F.sum(violation).alias("violations"))

    expected = spark.createDataFrame(
        [(i, r.rule, r.table, r.column) for i, r in enumerate(rules)],
        "rule_id int, rule string, table_name string, column_name string")
    return (expected.join(counted, "rule_id", "left")
            .select("rule", "table_name", "column_name",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
                    F.col("rule_id").alias("_order")))


def report(spark: SparkSession, tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Violations per rule, in the order of ``rules``."""
    # One row per rule: sorting it in a single partition avoids a sampling job.
    return (evaluate(spark, tables, rules).coalesce(1).sortWithinPartitions("_order")
            .drop("_order"))


class QualityGateFailed(RuntimeError):
    """Raised when a gate rule is violated; names the first such rule."""

    def __init__(self, rule_no: int, rule: str, violations: int):
        super().__init__(f"quality gate failed on rule {rule_no} '{rule}': "
                         f"{violations} violations")
        self.rule_no, self.rule, self.violations = rule_no, rule, violations


def gate_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The gate's three rules, each counted, with rule_no and failed."""
    counted = evaluate(spark, tables, reference_rules())
    return counted.select((F.col("_order") + 1).cast("int").alias("rule_no"), "rule",
                          "table_name", "violations",
                          (F.col("violations") > 0).alias("failed")) \
        .coalesce(1).sortWithinPartitions("rule_no")


def enforce_gate(report_rows: list) -> None:
    """Raise for the lowest-numbered failed rule of a collected gate report."""
    for row in sorted(report_rows, key=lambda r: r["rule_no"]):
        if row["failed"]:
            raise QualityGateFailed(row["rule_no"], row["rule"], row["violations"])
