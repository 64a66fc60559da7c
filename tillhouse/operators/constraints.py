"""Declarative table constraints, and data quality checks that substitute for database enforcement."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.operators.frames import create_small_dataframe, union_all

RULE_COLUMNS = ("table_name", "column_name", "rule_name")
_RULE_FIELDS = ", ".join(f"{column} string" for column in RULE_COLUMNS)


class Rule(NamedTuple):
    """A SQL predicate that every row must satisfy. As with a CHECK constraint, a null result passes."""

    column: str
    name: str
    holds: str


def not_null(*columns: str) -> tuple[Rule, ...]:
    return tuple(
        Rule(column, "not_null", f"{column} IS NOT NULL") for column in columns
    )


def non_negative(*columns: str) -> tuple[Rule, ...]:
    return tuple(Rule(column, "non_negative", f"{column} >= 0") for column in columns)


def in_range(column: str, low: int, high: int | None = None) -> Rule:
    return Rule(
        column,
        "range",
        f"{column} >= {low}" if high is None else f"{column} BETWEEN {low} AND {high}",
    )


def max_length(column: str, max_chars: int) -> Rule:
    return Rule(column, "length", f"length({column}) <= {max_chars}")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. `foreign_keys` maps its columns to the tables whose surrogate keys they reference."""

    name: str
    natural_key: tuple[str, ...]
    surrogate_key: str | None = None
    rules: tuple[Rule, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()


def check_row_rules(
    spark: SparkSession, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one finding per row and violated rule, scanning each table once without a shuffle.

    A finding contains the rule, the `offender` (the row's natural key as JSON) and the number of violating rows.
    """

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{rule.column}', '{rule.name}', {rule.holds}" for rule in table.rules
        )
        invalid_rows = df.filter(
            " OR ".join(f"NOT ({rule.holds})" for rule in table.rules)
        )
        rule_results = invalid_rows.selectExpr(
            f"to_json(struct({', '.join(table.natural_key)})) AS offender",
            f"stack({len(table.rules)}, {stack_args}) AS (column_name, rule_name, holds)",
        )
        return rule_results.filter("NOT holds").selectExpr(
            f"'{table.name}' AS table_name",
            "column_name",
            "rule_name",
            "offender",
            "1L AS violations",
        )

    empty_findings = create_small_dataframe(
        spark, [], f"{_RULE_FIELDS}, offender string, violations bigint"
    )
    return union_all(
        [
            empty_findings,
            *(check_table(table, df) for table, df in tables.items() if table.rules),
        ]
    )


def check_natural_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one 'unique' finding per duplicate natural key, using a single shuffle for all tables."""
    keys = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{', '.join(table.natural_key)}' AS column_name",
            f"array({', '.join(f'string({column})' for column in table.natural_key)}) AS key",
        )
        for table, df in tables.items()
    )
    duplicates = (
        keys.groupBy("table_name", "column_name", "key").count().filter("count > 1")
    )
    return duplicates.selectExpr(
        "table_name",
        "column_name",
        "'unique' AS rule_name",
        "to_json(key) AS offender",
        "count AS violations",
    )


def check_surrogate_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return findings for duplicate surrogate keys ('unique') and orphaned foreign keys ('foreign_key').

    All occurrences of a key, in its parent table and in foreign keys, are counted in one aggregation. This avoids a
    join per foreign key, and hot keys are partially aggregated before the shuffle. Foreign keys that reference tables
    missing from `tables` are not checked.
    """
    usages_by_parent = {
        table.name: [(table, table.surrogate_key, "unique")]
        for table in tables
        if table.surrogate_key
    }
    for table in tables:
        for column, parent_name in table.foreign_keys.items():
            usages_by_parent.get(parent_name, []).append((table, column, "foreign_key"))
    # Index each key usage by its parent table and its slot in that table's list. Slot 0 is the surrogate key itself.
    indexed_usages = [
        (parent_id, slot, *usage)
        for parent_id, usages in enumerate(usages_by_parent.values())
        for slot, usage in enumerate(usages)
    ]
    slots = range(max(map(len, usages_by_parent.values())))

    def unpivot_keys(table: Table) -> DataFrame:
        stack_args = [
            f"{parent_id}, {slot}, {column}"
            for parent_id, slot, source, column, _ in indexed_usages
            if source is table
        ]
        return tables[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (owner, slot, key)"
        )

    violations = (
        union_all(
            map(
                unpivot_keys,
                dict.fromkeys(source for _, _, source, _, _ in indexed_usages),
            )
        )
        .filter("key IS NOT NULL")
        .groupBy("owner", "key")
        .agg(
            expr(
                f"array({', '.join(f'count_if(slot = {slot})' for slot in slots)}) AS counts"
            )
        )
        .filter("counts[0] != 1")
        .selectExpr(
            "owner",
            "key",
            "counts[0] AS holders",
            "posexplode(counts) AS (slot, violations)",
        )
        .filter("violations > 0 AND (slot = 0 OR holders = 0)")
    )
    rule_lookup = create_small_dataframe(
        violations.sparkSession,
        [
            (parent_id, slot, source.name, column, rule)
            for parent_id, slot, source, column, rule in indexed_usages
        ],
        f"owner int, slot int, {_RULE_FIELDS}",
    )
    return violations.join(rule_lookup, ["owner", "slot"]).selectExpr(
        *RULE_COLUMNS, "string(key) AS offender", "violations"
    )


def check_all_constraints(
    spark: SparkSession, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Check row rules, unique keys and foreign keys, and return the combined findings."""
    return union_all(
        [
            check_row_rules(spark, tables),
            check_natural_keys(tables),
            check_surrogate_keys(tables),
        ]
    )


def broken_rules(findings: DataFrame) -> DataFrame:
    """Return one row per violated rule with its total number of violating rows."""
    return findings.groupBy(*RULE_COLUMNS).agg(expr("sum(violations) AS violations"))
