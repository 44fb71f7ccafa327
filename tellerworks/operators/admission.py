"""Deciding which offered rows may enter a ledger table, and why the others may not.

Rows pass a series of tests. The first that a row fails sets its `outcome` and `reason`; later tests
leave it alone, so a rejected row never blocks a valid one. Both stay null for a row that passes all.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.operators.constraints import (
    ALLOWED,
    NOT_NULL,
    TYPE,
    per_table_sql,
    value_sql,
    violations_sql,
    with_payload_map,
)
from tellerworks.plans.joins import lookup_join, with_exists_flag
from tellerworks.plans.reuse import materialize_by
from tellerworks.schema import LEDGER_TABLES, Table
from tellerworks.sources.tables import Tables

UNREADABLE = "UNREADABLE"
INVALID = "INVALID"
TOO_LONG = "TOO_LONG"
ORPHAN = "ORPHAN"
DUPLICATE = "DUPLICATE"
PASSED = "outcome IS NULL"


class _ParseSpec(NamedTuple):
    """How to read a payload as a row of one table: SQL for each of its columns, and for the rules it breaks."""

    values: list[str]
    violations: str


def _with_initial_outcome(rows: DataFrame) -> DataFrame:
    """Turn `is_readable` and `violations` into an outcome and a reason."""
    outcome = (
        f"CASE WHEN NOT is_readable THEN '{UNREADABLE}' WHEN violations = '' THEN NULL"
        f" WHEN violations RLIKE '{NOT_NULL}|{TYPE}|{ALLOWED}' THEN '{INVALID}' ELSE '{TOO_LONG}' END"
    )
    reason = (
        "if(is_readable, nullif(violations, ''), 'the payload is not a JSON object')"
    )
    return rows.selectExpr(
        "* EXCEPT (is_readable, violations)",
        f"{outcome} AS outcome",
        f"{reason} AS reason",
    )


def _parse_payloads(
    rows: DataFrame,
    row_id: str,
    table_column: str,
    readings: Mapping[Table, _ParseSpec],
) -> tuple[dict[Table, DataFrame], DataFrame]:
    """Parse all payloads in one pass. Returns the typed rows of each table, and as rejects those of any other."""
    heading = [row_id, table_column, "payload"]
    typed = (
        f"if({table_column} = '{table.name}', struct({', '.join(reading.values)}), NULL) AS {table.name}"
        for table, reading in readings.items()
    )
    violations = per_table_sql(
        table_column,
        {table.name: reading.violations for table, reading in readings.items()},
    )
    # A projection with a lambda in it is generated as many short methods. Without one, this would be a single
    # method, too long for the JVM ever to compile.
    is_readable = "exists(array(members), parsed -> parsed IS NOT NULL) AS is_readable"
    parsed = with_payload_map(rows).selectExpr(
        *heading, *typed, is_readable, f"{violations} AS violations"
    )
    shares = materialize_by(
        _with_initial_outcome(parsed), table_column, [table.name for table in readings]
    )
    known = {
        table: shares[table.name].select(
            *heading, f"{table.name}.*", "outcome", "reason"
        )
        for table in readings
    }
    verdict = f"'{UNREADABLE}' AS outcome", "'no ledger table has this name' AS reason"
    return known, shares[None].selectExpr(*heading, *verdict)


def read_inbox(
    records: DataFrame, tables: Iterable[Table], as_of: datetime
) -> tuple[dict[Table, DataFrame], DataFrame]:
    """The records for each of `tables` as its typed columns, with defaults filled and column rules tested.

    The references come from the record's own id columns, and the row has no id of its own yet. The records for
    other targets are returned beside them, as rejects.
    """

    def reading(table: Table) -> _ParseSpec:
        fields = table.fields[1:]
        values = [
            field.name if field.parent else f"{value_sql(field, as_of)} AS {field.name}"
            for field in fields
        ]
        return _ParseSpec(values, violations_sql(fields, typed=table.references))

    return _parse_payloads(
        records,
        "record_id",
        "target_table",
        {table: reading(table) for table in tables},
    )


def read_export(lines: DataFrame) -> tuple[dict[Table, DataFrame], DataFrame]:
    """The lines of each ledger table as its typed columns, without defaults, with column rules and lengths tested.

    The lines of unknown tables are returned beside them, as rejects.
    """

    def reading(table: Table) -> _ParseSpec:
        values = [f"{value_sql(field)} AS {field.name}" for field in table.fields]
        return _ParseSpec(values, violations_sql(table.fields, check_length=True))

    return _parse_payloads(
        lines,
        "line_id",
        "source_table",
        {table: reading(table) for table in LEDGER_TABLES},
    )


def validate_typed_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Test the column rules of rows that already have the types of `table`, but no id yet."""
    violations = violations_sql(table.fields[1:], typed=table.fields)
    return _with_initial_outcome(
        rows.selectExpr("*", "true AS is_readable", f"{violations} AS violations")
    )


def clear_valid_payloads(rows: DataFrame) -> DataFrame:
    """Keep the payload only where it is still needed, for the quarantine."""
    return rows.withColumn("payload", F.expr(f"if({PASSED}, NULL, payload)"))


def _reject(rows: DataFrame, condition: str, outcome: str, reason: str) -> DataFrame:
    return rows.withColumns(
        {
            "outcome": F.expr(
                f"coalesce(outcome, CASE WHEN {condition} THEN '{outcome}' END)"
            ),
            "reason": F.expr(
                f"coalesce(reason, CASE WHEN {condition} THEN '{reason}' END)"
            ),
        }
    )


def reject_orphans(
    rows: DataFrame, table: Table, parents: Tables, row_id: str
) -> DataFrame:
    """Reject the rows with a non-null reference that `parents` does not hold."""
    offered = rows
    for field in table.references:
        parent = parents[field.parent]
        checked = with_exists_flag(
            rows,
            parent,
            field.name,
            "_has_parent",
            spread_by=row_id,
            drawn_from=offered,
            usually=True,
        )
        is_orphan = f"{field.name} IS NOT NULL AND NOT _has_parent"
        rows = _reject(
            checked, is_orphan, ORPHAN, f"{field.name}: not in {field.parent.name}"
        ).drop("_has_parent")
    return rows


def reject_existing_keys(
    rows: DataFrame, stored: DataFrame, columns: list[str], row_id: str
) -> DataFrame:
    """Reject the rows that hold, in any of `columns`, a value that is already stored."""
    for name in columns:
        taken = stored.select(name).distinct()
        checked = with_exists_flag(
            rows, taken, name, "_is_taken", spread_by=row_id, usually=False
        )
        rows = _reject(checked, "_is_taken", DUPLICATE, f"{name}: already stored").drop(
            "_is_taken"
        )
    return rows


def reject_duplicates(rows: DataFrame, columns: list[str], row_id: str) -> DataFrame:
    """Reject the rows that share any of `columns` with an earlier row that had passed all tests so far.

    This reads `rows` once more per column, so materialize them first if they are costly.
    """
    offered, passed = rows, rows.where(PASSED)
    for name in columns:
        firsts = passed.groupBy(name).agg(
            F.min(row_id).alias("_first"), F.count("*").alias("_holders")
        )
        repeated = firsts.where("_holders > 1")
        checked = lookup_join(
            rows,
            repeated,
            name,
            "left",
            spread_by=row_id,
            drawn_from=offered,
            measure=True,
        )
        rows = _reject(
            checked, f"{row_id} > _first", DUPLICATE, f"{name}: repeats an earlier row"
        ).select(rows.columns)
    return rows
