"""Defaults and constraints, generated from the declared schemas.

Rows arrive as JSON payloads. `with_payload_map` parses each payload once; the expressions below then read
the `members` map. They are built as SQL strings because one is needed for every column of every table.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.payloads import conversion_sql, parse_json_map
from tellerworks.plans.frames import union_all, with_column_evaluated_once
from tellerworks.plans.joins import lookup_join, with_exists_flag
from tellerworks.plans.sizes import repartition_across_cores
from tellerworks.schema import (
    FRAUD_REVIEWS,
    LEDGER_TABLES,
    LOAD_TIME,
    TRADES,
    Field,
    Table,
)
from tellerworks.sources.tables import Tables

NOT_NULL = "NOT_NULL"
TYPE = "TYPE"
ALLOWED = "ALLOWED"
LENGTH = "LENGTH"
REFERENCE = "REFERENCE"


def with_payload_map(records: DataFrame) -> DataFrame:
    """Add a `members` column with the payload parsed as a map, or null if it is not a JSON object."""
    return with_column_evaluated_once(
        repartition_across_cores(records), "members", parse_json_map(F.col("payload"))
    )


def _default_text(field: Field, as_of: datetime) -> str:
    if field.default != LOAD_TIME:
        return field.default
    return str(as_of.date() if field.type == "date" else as_of)


def _payload_field_sql(field: Field) -> str:
    return f"members['{field.name}']"


def _is_omitted_sql(field: Field) -> str:
    return f"NOT map_contains_key(members, '{field.name}')"


def value_sql(field: Field, defaults_as_of: datetime | None = None) -> str:
    """Build SQL to cast a payload field to its column type. With `defaults_as_of`, use the default if omitted."""
    value = conversion_sql(_payload_field_sql(field), field.type)
    if field.default is None or defaults_as_of is None:
        return value
    return f"if({_is_omitted_sql(field)}, CAST('{_default_text(field, defaults_as_of)}' AS {field.type}), {value})"


def _field_violation_sql(field: Field, typed: bool, check_length: bool) -> str | None:
    value = field.name if typed else _payload_field_sql(field)
    checks = {}
    if field.required:
        checks[NOT_NULL] = f"{value} IS NULL"
    if field.type != "string" and not typed:
        checks[TYPE] = f"{value} IS NOT NULL AND {value_sql(field)} IS NULL"
    if field.allowed:
        checks[ALLOWED] = f"{value} NOT IN {field.allowed}"
    if field.max_length and check_length:
        checks[LENGTH] = f"length({value}) > {field.max_length}"
    if not checks:
        return None
    return "CASE {} END".format(
        " ".join(
            f"WHEN {condition} THEN '{rule}'" for rule, condition in checks.items()
        )
    )


def violations_sql(
    fields: Iterable[Field], typed: Sequence[Field] = (), check_length: bool = False
) -> str:
    """Build SQL that lists a row's violations, e.g. `amount: TYPE; status: ALLOWED`, or an empty string if none.

    Fields in `typed` are read from the row's columns; all others are read from `members`.
    """
    rules = {
        field.name: _field_violation_sql(field, field in typed, check_length)
        for field in fields
    }
    return "concat_ws('; ', {})".format(
        ", ".join(f"'{name}: ' || {rule}" for name, rule in rules.items() if rule)
    )


def _explode_violations(df: DataFrame, violations: str, *keys: str) -> DataFrame:
    pairs = F.explode(F.str_to_map(F.expr(violations), F.lit("; "), F.lit(": ")))
    return df.select(*keys, pairs.alias("column_name", "rule")).where(
        "rule IS NOT NULL"
    )


def per_table_sql(table_column: str, expressions: dict[str, str]) -> str:
    """Build a SQL CASE that selects each row's expression by the table name in `table_column`."""
    branches = " ".join(
        f"WHEN '{name}' THEN {expression}" for name, expression in expressions.items()
    )
    return f"CASE {table_column} {branches} END"


def _filter_parseable(records: DataFrame) -> DataFrame:
    return with_payload_map(records).where("members IS NOT NULL")


def fill_defaults(df: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Add defaults for `table` columns missing from typed rows, except the primary key. Existing nulls are kept."""
    missing = (field for field in table.fields[1:] if field.name not in df.columns)
    return df.withColumns(
        {
            field.name: F.lit(_default_text(field, as_of)).cast(field.type)
            for field in missing
        }
    )


def row_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return not-null and allowed-value violations in typed rows of `table`, one row per id and invalid column."""
    return _explode_violations(
        df, violations_sql(table.fields, typed=table.fields), table.key
    )


def stored_violations(
    df: DataFrame, table: Table, parents: Tables, base_columns: Sequence[str]
) -> DataFrame:
    """Return column and foreign key violations in stored rows as `base_columns`, column, rule and `bad_value`."""
    checked = df
    for field in table.references:
        flag_column = f"_has_{field.name}"
        checked = with_exists_flag(
            checked,
            parents[field.parent],
            field.name,
            flag_column,
            spread_by=table.key,
            drawn_from=df,
        )

    def build_check_sql(field: Field) -> str:
        rule = (
            _field_violation_sql(field, typed=True, check_length=False)
            or "string(NULL)"
        )
        if field.parent:
            rule = (
                f"if({field.name} IS NULL OR _has_{field.name}, {rule}, '{REFERENCE}')"
            )
        return f"struct('{field.name}' AS column_name, {rule} AS rule, string({field.name}) AS bad_value)"

    checks = ", ".join(
        build_check_sql(field)
        for field in table.fields
        if field.required or field.allowed or field.parent
    )
    return checked.selectExpr(*base_columns, f"inline(array({checks}))").where(
        "rule IS NOT NULL"
    )


def inbox_violations(inbox: DataFrame) -> DataFrame:
    """Return missing, mistyped or disallowed values in parseable inbox records, one row per record and column."""
    rules = {
        table.name: violations_sql(table.fields[1:], typed=table.references)
        for table in LEDGER_TABLES
    }
    violations = per_table_sql("target_table", rules)
    return _explode_violations(
        _filter_parseable(inbox), violations, "record_id", "target_table"
    ).distinct()


def inbox_defaults(inbox: DataFrame, as_of: datetime) -> DataFrame:
    """Return the resolved value and its origin for each parseable inbox record and column with a default.

    `origin` is DEFAULT for an omitted field, EXPLICIT_NULL for a null, BAD for a value that fails type
    conversion, and GIVEN otherwise.
    """

    def build_struct(field: Field) -> str:
        return (
            f"struct('{field.name}' AS column_name, {_is_omitted_sql(field)} AS is_omitted,"
            f" {_payload_field_sql(field)} IS NULL AS is_null, CAST({value_sql(field, as_of)} AS string) AS final_value)"
        )

    by_table = {
        table.name: [build_struct(field) for field in table.fields if field.default]
        for table in LEDGER_TABLES
    }
    array_exprs = {
        name: f"array({', '.join(structs)})"
        for name, structs in by_table.items()
        if structs
    }
    origin = (
        "CASE WHEN is_omitted THEN 'DEFAULT' WHEN is_null THEN 'EXPLICIT_NULL'"
        " WHEN final_value IS NULL THEN 'BAD' ELSE 'GIVEN' END"
    )
    return (
        _filter_parseable(
            inbox.select("record_id", "target_table", "payload").distinct()
        )
        .selectExpr(
            "record_id",
            "target_table",
            f"inline({per_table_sql('target_table', array_exprs)})",
        )
        .selectExpr(
            "record_id",
            "target_table",
            "column_name",
            f"{origin} AS origin",
            "final_value",
        )
    )


def find_duplicate_keys(export: DataFrame) -> DataFrame:
    """Find primary key and unique column values that occur on multiple parseable lines of a ledger export."""

    def build_key_map(table: Table) -> str:
        fields = (
            field for field in table.fields if field.unique or field.name == table.key
        )
        return "map({})".format(
            ", ".join(
                f"'{field.name}', CAST({value_sql(field)} AS string)"
                for field in fields
            )
        )

    pairs = F.explode(
        F.expr(
            per_table_sql(
                "source_table",
                {table.name: build_key_map(table) for table in LEDGER_TABLES},
            )
        )
    )
    return (
        _filter_parseable(export)
        .select("source_table", "line_id", pairs.alias("column_name", "key_value"))
        .where("key_value IS NOT NULL")
        .groupBy("source_table", "column_name", "key_value")
        .agg(F.count("*").alias("n"), F.min("line_id").alias("first_line_id"))
        .where("n > 1")
    )


def find_foreign_key_violations(
    tables: Tables,
    child_tables: Iterable[Table] = (*LEDGER_TABLES, TRADES, FRAUD_REVIEWS),
) -> DataFrame:
    """Find rows in `child_tables` whose direct parent does not exist. Null foreign keys are valid."""

    def find_orphans(table: Table, field: Field) -> DataFrame:
        child_df = tables[table].select(table.key, field.name).dropna()
        if table.redelivered:
            child_df = child_df.distinct()
        parent_keys = tables[field.parent].select(field.name)
        return lookup_join(
            child_df, parent_keys, field.name, "left_anti", spread_by=table.key
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            f"'{field.name}' AS column_name",
            f"{field.name} AS missing_id",
        )

    return union_all(
        find_orphans(table, field)
        for table in child_tables
        for field in table.references
    )
