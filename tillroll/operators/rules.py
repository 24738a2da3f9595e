"""Declarative data quality rules. Any number of rules can be evaluated in one pass over a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """A data quality check on a single column.

    ``broken`` is true for rows that violate the rule, and ``value`` is the number being checked. A uniqueness
    rule has no ``broken``, because it cannot be evaluated on a single row.
    """

    column: str
    test: str
    broken: Column | None = None
    value: Column | None = None

    def labels(self) -> list[Column]:
        """Return the two columns that identify this rule in a report."""
        return [
            lit(self.column).alias("column_name"),
            lit(self.test).alias("test_name"),
        ]


def not_null(column: str) -> ValidationRule:
    """Require a non-null value. This is the only rule that nulls violate."""
    return ValidationRule(column, "not_null", isnull(column))


def unique(column: str) -> ValidationRule:
    """Require the column to have no duplicate values."""
    return ValidationRule(column, "unique")


def between(column: str, min_value: float, max_value: float) -> ValidationRule:
    """Require the value to be within an inclusive range."""
    value = col(column)
    return ValidationRule(
        column, "between", ~value.between(min_value, max_value), value
    )


def length_between(
    column: str, min_length: int, max_length: int, text: Column | None = None
) -> ValidationRule:
    """Require the string length to be within a range. Pass ``text`` to check a cleaned form of the column."""
    length = F.length(column if text is None else text)
    return ValidationRule(
        column, "length", ~length.between(min_length, max_length), length
    )


def not_negative(column: str) -> ValidationRule:
    """Require the value to be zero or greater."""
    value = col(column)
    return ValidationRule(column, "not_negative", value < 0, value)


def at_most(column: str, limit: int) -> ValidationRule:
    """Require the value to be no greater than ``limit``."""
    value = col(column)
    return ValidationRule(column, f"at_most_{limit}", value > limit, value)


def find_violations(
    df: DataFrame, rule: ValidationRule, by: Sequence[str] = ()
) -> DataFrame:
    """Return the violating rows or, for uniqueness, the values duplicated within ``by`` and their ``row_count``."""
    if rule.broken is not None:
        return df.filter(rule.broken)
    value_counts = (
        df.dropna(subset=rule.column)
        .groupBy(*by, rule.column)
        .agg(count("*").alias("row_count"))
    )
    return value_counts.filter("row_count > 1")


def list_failures(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return one row per input row and violated rule, adding ``column_name``, ``test_name`` and ``bad_value``."""
    row_rules = [rule for rule in rules if rule.broken is not None]
    failures = [
        when(
            rule.broken,
            struct(*rule.labels(), lit(rule.value).cast("double").alias("bad_value")),
        )
        for rule in row_rules
    ]
    has_violation = reduce(Column.__or__, (rule.broken for rule in row_rules))
    return df.filter(has_violation).select("*", inline(array_compact(array(*failures))))


def count_failures(
    models: Mapping[str, tuple[DataFrame, Sequence[ValidationRule]]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, model and rule, with the number of ``failures`` and whether it ``passed``.

    A group that is missing from a model passes that model's rules.
    """
    flag_dfs, results = [], []
    for model, (df, rules) in models.items():
        flags = []
        for rule in rules:
            flag_col = f"_breaks_{len(results)}"
            if rule.broken is None:
                flag_dfs.append(
                    find_violations(df, rule, by).select(*by, lit(True).alias(flag_col))
                )
            else:
                flags.append(rule.broken.alias(flag_col))
            labels = [lit(model).alias("model_name"), *rule.labels()]
            results.append(struct(*labels, count_if(flag_col).alias("failures")))
        flag_dfs.append(df.select(*by, *flags))
    flagged = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), flag_dfs
    )
    failure_counts = flagged.groupBy(*by).agg(array(*results).alias("results"))
    return failure_counts.select(*by, inline("results")).withColumn(
        "passed", expr("failures = 0")
    )
