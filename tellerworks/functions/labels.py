"""Expressions that map values to labels: CASE WHEN chains and message templates."""

from collections.abc import Collection, Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = Column | str | int | None


def first_match(*branches: tuple[Column, Value], otherwise: Value = None) -> Column:
    """Return the value of the first branch whose condition is true."""
    case_expr = F.when(*branches[0])
    for condition, value in branches[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def map_by_thresholds(
    metric: Column, thresholds: Iterable[tuple[float, Value]], otherwise: Value
) -> Column:
    """Return the value for the first threshold that `metric` meets. Thresholds must be in descending order."""
    return first_match(
        *((metric >= threshold, value) for threshold, value in thresholds),
        otherwise=otherwise,
    )


def isin_integers(column: str, values: Collection[int]) -> Column:
    """Build an `isin` predicate for a long list of integers, avoiding one JVM call per value."""
    return (
        F.expr(f"{column} IN ({', '.join(map(str, values))})")
        if values
        else F.lit(False)
    )


def format_message(template: str, **values: Column | str | float) -> Column:
    """Fill the `{name}` placeholders in `template`. The result is null if any substituted value is null."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        if text:
            parts.append(F.lit(text))
        if name:
            parts.append(F.lit(values[name]).cast("string"))
    return F.concat(*parts)


def concat_distinct_labels(column: str, labels: Iterable[str]) -> Column:
    """Aggregate the `labels` present in `column` into a sorted, comma-separated string.

    Using one boolean per label keeps the aggregation in whole-stage codegen, unlike `collect_set`.
    """
    value = F.col(column)
    return F.concat_ws(
        ",", *(F.when(F.bool_or(value == label), label) for label in sorted(labels))
    )
