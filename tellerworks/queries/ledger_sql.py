"""DuckDB SQL for the queries that validate, load and migrate the ledger."""

from tellerworks.queries.sql_terms import AS_OF, converted, json_object, stacked
from tellerworks.schema import (
    CATEGORIES,
    CUSTOMERS,
    LEDGER_TABLES,
    LOAD_TIME,
    TRANSACTIONS,
    Field,
    Table,
)

_PARSED_INBOX = f"(SELECT *, {json_object('payload')} AS doc FROM (SELECT DISTINCT * FROM ledger_inbox))"
_PARSED_LEGACY_ROWS = f"(SELECT *, {json_object('payload')} AS doc FROM legacy_rows)"
_TABLE_NAMES = tuple(table.name for table in LEDGER_TABLES)


def _raw_value(field: Field) -> str:
    return f"json_extract_string(doc, '{field.name}')"


def _typed_value(field: Field) -> str:
    return converted(_raw_value(field), field.type)


def _value_or_default(field: Field) -> str:
    if field.default is None:
        return field.name if field.parent else _typed_value(field)
    default = AS_OF if field.default == LOAD_TIME else f"'{field.default}'"
    return f"if(json_exists(doc, '{field.name}'), {_typed_value(field)}, ({default})::{field.type.removesuffix('_ntz')})"


def _constraint_violation(field: Field, raw_expr: str, typed_expr: str) -> str:
    is_allowed = f"{raw_expr} IN {field.allowed}" if field.allowed else "true"
    return (
        f"CASE WHEN {raw_expr} IS NULL THEN if({field.required}, 'NOT_NULL', NULL)"
        f" WHEN {typed_expr} IS NULL THEN 'TYPE' WHEN NOT {is_allowed} THEN 'ALLOWED' END"
    )


def _record_violation(field: Field) -> str:
    return _constraint_violation(
        field,
        *(
            (field.name, field.name)
            if field.parent
            else (_raw_value(field), _typed_value(field))
        ),
    )


APPLY_DEFAULTS = stacked(
    *(
        f"""SELECT record_id, target_table, '{field.name}' AS column_name,
                   CASE WHEN NOT json_exists(doc, '{field.name}') THEN 'DEFAULT'
                        WHEN {_typed_value(field)} NOT NULL THEN 'GIVEN'
                        WHEN {_raw_value(field)} NOT NULL THEN 'BAD' ELSE 'EXPLICIT_NULL' END AS origin,
                   ({_value_or_default(field)})::VARCHAR AS final_value
            FROM {_PARSED_INBOX} WHERE target_table = '{table.name}' AND doc NOT NULL"""
        for table in LEDGER_TABLES
        for field in table.fields
        if field.default
    )
)

CHECK_CONSTRAINTS = stacked(
    *(
        f"""FROM (SELECT record_id, target_table, unnest({table.columns[1:]}) AS column_name,
                         unnest([{", ".join(map(_record_violation, table.fields[1:]))}]) AS rule
                  FROM {_PARSED_INBOX} WHERE target_table = '{table.name}' AND doc NOT NULL) WHERE rule NOT NULL"""
        for table in LEDGER_TABLES
    )
)

CHECK_UNIQUE = stacked(
    *(
        f"""SELECT source_table, '{field.name}' AS column_name, {_typed_value(field)}::VARCHAR AS key_value,
                   count(*) AS n, min(line_id) AS first_line_id
            FROM {_PARSED_LEGACY_ROWS} WHERE source_table = '{table.name}' AND key_value NOT NULL GROUP BY ALL HAVING n > 1"""
        for table in LEDGER_TABLES
        for field in table.fields
        if field.unique or field.name == table.key
    )
)

CHECK_FOREIGN_KEYS = stacked(
    *(
        f"""SELECT DISTINCT '{table}' AS table_name, {primary_key} AS row_id, '{foreign_key}' AS column_name, {foreign_key} AS missing_id
            FROM {table} WHERE {foreign_key} NOT NULL AND {foreign_key} NOT IN (SELECT {foreign_key} FROM {parent_table})"""
        for table, primary_key, foreign_key, parent_table in (
            ("accounts", "account_id", "customer_id", "customers"),
            ("ledger_transactions", "transaction_id", "account_id", "accounts"),
            ("ledger_transactions", "transaction_id", "category_id", "categories"),
            ("loan_payments", "payment_id", "account_id", "accounts"),
            ("trades", "trade_id", "account_id", "accounts"),
            ("fraud_reviews", "review_id", "transaction_id", "ledger_transactions"),
        )
    )
)


def _any_of(conditions: list[str]) -> str:
    return " OR ".join(conditions) or "false"


def _violates_foreign_key(key_expr: str, field: Field, parent_relation: str) -> str:
    return f"{key_expr} NOT NULL AND {key_expr} NOT IN (SELECT {field.name} FROM {parent_relation})"


def _load_outcomes_sql(table: Table) -> str:
    """Build a query returning the inbox records for `table` with typed columns, load outcome and new ID."""
    fields = table.fields[1:]
    orphan_conditions = [
        _violates_foreign_key(f"r.{field.name}", field, field.parent.name)
        for field in table.references
    ]
    duplicate_conditions = [
        f"r.{column} IN (SELECT {column} FROM {table.name})"
        f" OR record_id > min(record_id) OVER (PARTITION BY flaw, r.{column})"
        for column in table.unique_columns
    ]
    return f"""
WITH typed AS (
    SELECT record_id, target_table, {", ".join(f"{_value_or_default(field)} AS {field.name}" for field in fields)},
           CASE WHEN doc IS NULL THEN 'UNREADABLE'
                WHEN coalesce({", ".join(map(_record_violation, fields))}) NOT NULL THEN 'INVALID'
                WHEN {_any_of(orphan_conditions)} THEN 'ORPHAN' END AS flaw
    FROM {_PARSED_INBOX} r WHERE target_table = '{table.name}'
), decided AS (SELECT *, coalesce(flaw, if({_any_of(duplicate_conditions)}, 'DUPLICATE', 'INSERTED')) AS outcome FROM typed r)
SELECT *, if(outcome = 'INSERTED', (SELECT coalesce(max({table.key}), 0) FROM {table.name})
             + row_number() OVER (PARTITION BY outcome ORDER BY record_id), NULL) AS {table.key}
FROM decided
"""


def _inserted_rows_sql(table: Table, *extra_columns: str) -> str:
    return f"SELECT {', '.join([*extra_columns, *table.columns])} FROM ({_load_outcomes_sql(table)}) WHERE outcome = 'INSERTED'"


LEDGER_LOAD = stacked(
    *(
        f"SELECT record_id, target_table, outcome, {table.key} AS new_id FROM ({_load_outcomes_sql(table)})"
        for table in LEDGER_TABLES
    ),
    f"SELECT record_id, target_table, 'UNREADABLE' AS outcome FROM {_PARSED_INBOX} WHERE target_table NOT IN {_TABLE_NAMES}",
)

LOADED_TABLES = {
    table.name: stacked(f"FROM {table.name}", _inserted_rows_sql(table))
    for table in LEDGER_TABLES
}

APPEND_ROWS = _inserted_rows_sql(TRANSACTIONS, "record_id")

INSERT_OR_IGNORE = stacked("FROM customers", _inserted_rows_sql(CUSTOMERS, "record_id"))

ENSURE_CATEGORIES = f"""
WITH requests AS (
    FROM (VALUES (0, 1, 'Investments', 'EXPENSE'), (0, 2, 'Dividends', 'INCOME'), (0, 3, 'Crypto', 'EXPENSE'),
                 (0, 4, 'Crypto Sale', 'INCOME')) AS trading(queue, place, category_name, category_type)
    UNION ALL
    SELECT 1, record_id, category_name, category_type FROM ({_load_outcomes_sql(CATEGORIES)}) WHERE flaw IS NULL
), firsts AS (
    SELECT DISTINCT ON (category_name) * FROM requests ANTI JOIN categories USING (category_name) ORDER BY queue, place
)
SELECT *, false AS created FROM categories
UNION ALL
SELECT (SELECT coalesce(max(category_id), 0) FROM categories) + row_number() OVER (ORDER BY queue, place),
       category_name, category_type, true
FROM firsts
"""

TABLE_COUNTS = stacked(
    *(
        f"""SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS rows_before,
                   count(*) AS rows_added, (SELECT count(*) FROM ({LOADED_TABLES[table.name]})) AS rows_after
            FROM ({_inserted_rows_sql(table)})"""
        for table in LEDGER_TABLES
    )
)


def _migration_cte(table: Table) -> str:
    """Build a CTE returning the legacy export rows for `table` with typed columns and migration outcome."""
    violation_exprs = (
        _constraint_violation(field, _raw_value(field), _typed_value(field))
        for field in table.fields
    )
    too_long_conditions = [
        f"length({_raw_value(field)}) > {field.max_length}"
        for field in table.fields
        if field.max_length
    ]
    orphan_conditions = [
        _violates_foreign_key(
            _typed_value(field),
            field,
            f"old_{field.parent.name} WHERE outcome = 'MIGRATED'",
        )
        for field in table.references
    ]
    unique_columns = (table.key, *table.unique_columns)
    duplicate_conditions = [
        f"line_id > min(line_id) OVER (PARTITION BY flaw, {column})"
        for column in unique_columns
    ]
    return f"""old_{table.name} AS (
    SELECT *, coalesce(flaw, if({_any_of(duplicate_conditions)}, 'DUPLICATE', 'MIGRATED')) AS outcome
    FROM (SELECT line_id, source_table, {", ".join(f"{_typed_value(field)} AS {field.name}" for field in table.fields)},
                 CASE WHEN doc IS NULL THEN 'UNREADABLE' WHEN coalesce({", ".join(violation_exprs)}) NOT NULL THEN 'INVALID'
                      WHEN {_any_of(too_long_conditions)} THEN 'TOO_LONG' WHEN {_any_of(orphan_conditions)} THEN 'ORPHAN' END AS flaw
          FROM {_PARSED_LEGACY_ROWS} WHERE source_table = '{table.name}'))"""


MIGRATE_LEDGER = f"WITH {', '.join(map(_migration_cte, LEDGER_TABLES))} " + stacked(
    *(
        f"""SELECT line_id, source_table, outcome, if(outcome = 'MIGRATED', {table.key}, NULL) AS row_id,
                   if(outcome = 'MIGRATED', {amount_expr}, NULL)::DECIMAL(15,2) AS money FROM old_{table.name}"""
        for table, amount_expr in zip(
            LEDGER_TABLES,
            ("credit_limit", "balance", "NULL", "amount", "amount_due"),
            strict=True,
        )
    ),
    f"SELECT line_id, source_table, 'UNREADABLE' AS outcome FROM legacy_rows WHERE source_table NOT IN {_TABLE_NAMES}",
)
