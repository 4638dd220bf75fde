"""Not-null and width constraints. Parquet tables enforce neither, so they are validated before each write."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, struct, to_json, when

from starmart.warehouse.tables import STAGING_TABLES, Table

NOT_NULL = "not_null"
WIDTH = "width"
INVALID_ROW_COLUMN = "_invalid"


@dataclass(frozen=True)
class Rule:
    """A constraint on one column. ``breach`` is a SQL predicate that is true on violation and never null."""

    column: str
    kind: str
    breach: str


class ConstraintViolationError(Exception):
    """Raised when a write is rejected because rows violate the table's constraints."""

    def __init__(self, table: Table, counts: Mapping[Rule, int]):
        details = ", ".join(
            f"{rule.column} {rule.kind}: {count}"
            for rule, count in counts.items()
            if count
        )
        super().__init__(f"rows break the rules of {table.name} ({details})")
        self.counts = dict(counts)


def get_constraints(table: Table) -> list[Rule]:
    """Return all constraints on the input columns of ``table``."""
    rules = []
    for field in table.supplied_fields:
        if field.required:
            rules.append(Rule(field.name, NOT_NULL, f"{field.name} IS NULL"))
        if field.width:
            exceeds_width = f"({field.name} IS NOT NULL AND octet_length({field.name}) > {field.width})"
            rules.append(Rule(field.name, WIDTH, exceeds_width))
    return rules


def get_post_staging_constraints(table: Table) -> list[Rule]:
    """Return the table's constraints, except width limits already enforced by a staging column of the same name."""
    staging_widths = {
        field.name: field.width
        for staging in STAGING_TABLES
        for field in staging.fields
        if field.width
    }
    enforced = [
        field.name
        for field in table.fields
        if staging_widths.get(field.name, math.inf) <= (field.width or 0)
    ]
    return [
        rule
        for rule in get_constraints(table)
        if rule.kind != WIDTH or rule.column not in enforced
    ]


def filter_valid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the staged rows that satisfy a star schema table's constraints on the columns present in ``df``."""
    return df.filter(
        ~_violates_any_rule(
            [
                rule
                for rule in get_post_staging_constraints(table)
                if rule.column in df.columns
            ]
        )
    )


def with_invalid_row_column(df: DataFrame, table: Table) -> DataFrame:
    """Add ``INVALID_ROW_COLUMN``, which holds a copy of the row if it violates a constraint and is null otherwise.

    Once materialized, only this sparse column has to be read to count or quarantine the invalid rows.
    """
    return df.withColumn(
        INVALID_ROW_COLUMN,
        when(_violates_any_rule(get_constraints(table)), struct("*")),
    )


def split_by_rules(df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split the materialized output of ``with_invalid_row_column`` into valid and invalid rows."""
    rules = [rule for rule in get_constraints(table) if rule.column in df.columns]
    return df.drop(INVALID_ROW_COLUMN).filter(~_violates_any_rule(rules)), df.filter(
        isnotnull(INVALID_ROW_COLUMN)
    ).select(f"{INVALID_ROW_COLUMN}.*")


def invalid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return each invalid row as JSON, along with every constraint it violates."""
    rules = get_constraints(table)
    violations_sql = ", ".join(
        f"IF({rule.breach}, named_struct('column_name', '{rule.column}', 'rule', '{rule.kind}'), NULL)"
        for rule in rules
    )
    return df.filter(_violates_any_rule(rules)).select(
        lit(table.name).alias("table_name"),
        expr(f"array_compact(array({violations_sql}))").alias("broken_rules"),
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row_json"),
    )


def enforce(df: DataFrame, table: Table) -> None:
    """Count violations of every constraint in one pass, and raise ``ConstraintViolationError`` if there are any."""
    rules = get_constraints(table)
    violation_counts = df.selectExpr(
        *(f"count_if({rule.breach})" for rule in rules)
    ).first()
    if any(violation_counts):
        raise ConstraintViolationError(
            table, dict(zip(rules, violation_counts, strict=True))
        )


def _violates_any_rule(rules: Sequence[Rule]) -> Column:
    return expr(" OR ".join(rule.breach for rule in rules) or "false")
