"""Test loads, migrations and upserts, including idempotency and recovery from interrupted runs."""

import json
from datetime import date

import pytest

from tellerworks.analysis import Analysis
from tellerworks.jobs import ledger, load, migrate, trends
from tellerworks.jobs.compaction import compact
from tellerworks.operators.constraints import fill_defaults, row_violations
from tellerworks.plans.frames import literal_rows
from tellerworks.plans.joins import filter_unprocessed
from tellerworks.schema import (
    ACCOUNTS,
    CATEGORIES,
    CUSTOMERS,
    INBOX,
    LEDGER_TABLES,
    TRANSACTIONS,
)
from tellerworks.sources.store import Store
from tests.feeds import make_inbox_transaction
from tests.rows import (
    AS_OF,
    row_multiset,
    bank,
    index_by_key,
    populate_store,
    get_executed_plan,
    make_dataframe,
    values,
)


def test_every_record_is_loaded_or_quarantined_exactly_once(spark, store, monkeypatch):
    populate_store(store, bank(spark, [{"transaction_id": 70}], accounts=[{}]))
    # The truncated payload is synthetic test data.
    records = [
        make_inbox_transaction(9),
        make_inbox_transaction(2),
        make_inbox_transaction(2),
        make_inbox_transaction(3, amount="x", status="done"),
        make_inbox_transaction(4, account_id=8),
    ]
    records += [
        {"record_id": 5, "target_table": "customers", "payload": '{"a'},
        {"record_id": 6, "target_table": "x"},
    ]
    inbox_df = make_dataframe(spark, INBOX, records)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "_publish", lambda _: 1 / 0)
        load.load_inbox(store, inbox_df, AS_OF, only=[TRANSACTIONS])
    reopened_store = Store(spark, store.root)
    load.load_inbox(reopened_store, inbox_df, AS_OF)
    load.load_inbox(
        reopened_store,
        make_dataframe(spark, INBOX, [*records, make_inbox_transaction(1)]),
        AS_OF,
        only=[TRANSACTIONS],
    )

    assert index_by_key(
        load.with_record_ids(reopened_store, TRANSACTIONS, "left"),
        "transaction_id",
        "record_id",
    ) == {70: None, 71: 2, 72: 9, 73: 1}
    assert index_by_key(
        reopened_store.read(load.QUARANTINE),
        "record_id",
        "outcome",
        "reason",
        "payload",
    ) == {
        3: ("INVALID", "amount: TYPE; status: ALLOWED", records[3]["payload"]),
        4: ("ORPHAN", "account_id: not in accounts", records[4]["payload"]),
        5: ("UNREADABLE", "the payload is not a JSON object", '{"a'),
        6: ("UNREADABLE", "no ledger table has this name", None),
    }


def test_inserting_typed_rows_applies_defaults_and_keeps_first_valid_duplicate(
    spark, store
):
    populate_store(store, bank(spark, customers=[{"email": "taken"}]), [CUSTOMERS])
    rows = [
        (1, None, "a", True),
        (2, "Two", "a", None),
        (3, "Three", "a", True),
        (4, "Four", "taken", True),
    ]
    df = literal_rows(
        spark, rows, "place int, full_name string, email string, is_active boolean"
    )
    for expected_inserts in (1, 0):
        assert (
            ledger.insert_or_ignore(
                store, CUSTOMERS, fill_defaults(df, CUSTOMERS, AS_OF), "place"
            ).total
            == expected_inserts
        )
    stored = index_by_key(
        store.read("customers"),
        "customer_id",
        "full_name",
        "joined_date",
        "credit_limit",
        "is_active",
    )
    assert stored[2] == ("Two", date(2026, 6, 30), 5000, None) and len(stored) == 2


def test_reports_constraint_violations_in_stored_rows(spark):
    accounts_df = make_dataframe(
        spark, ACCOUNTS, [{}, {"account_type": "checking", "customer_id": None}]
    )
    assert set(values(row_violations(accounts_df, ACCOUNTS))) == {
        (2, "customer_id", "NOT_NULL"),
        (2, "account_type", "ALLOWED"),
    }


def test_existing_category_keeps_its_id_and_type(spark, store):
    populate_store(
        store,
        bank(spark, categories=[{"category_id": 4, "category_name": "Rent"}]),
        [CATEGORIES],
    )
    categories = [("rent", "INCOME"), ("Rent", "INCOME"), ("rent", "TRANSFER")]
    for _ in range(2):
        assert ledger.ensure_categories(store, categories) == {"Rent": 4, "rent": 5}
    assert sorted(values(store.read("categories"))) == [
        (4, "Rent", "EXPENSE"),
        (5, "rent", "INCOME"),
    ]


def test_migration_cascades_rejections_to_child_rows_and_is_idempotent(spark, store):
    lines = [
        (
            "ledger_transactions",
            {"transaction_id": 1, "account_id": 7, "amount": 1, "txn_type": "DEBIT"},
        ),
        (
            "ledger_transactions",
            {
                "transaction_id": 1,
                "account_id": 8,
                "amount": 0.1 + 0.2,
                "txn_type": "DEBIT",
            },
        ),
        (
            "accounts",
            {
                "account_id": 7,
                "customer_id": 1,
                "account_type": "LOAN",
                "account_number": "A",
            },
        ),
        (
            "accounts",
            {
                "account_id": 8,
                "customer_id": 2,
                "account_type": "LOAN",
                "account_number": "A",
            },
        ),
        ("customers", {"customer_id": 1, "full_name": "x" * 101, "email": "a"}),
        ("customers", {"customer_id": 2, "full_name": "😀" * 100, "email": "a"}),
        ("customers", {"customer_id": 2, "full_name": "Same id", "email": "b"}),
        (
            "customers",
            {"customer_id": 3, "full_name": "Same email as a duplicate", "email": "b"},
        ),
    ]
    export = bank(
        spark,
        legacy_rows=[
            {"source_table": name, "payload": json.dumps(row)} for name, row in lines
        ],
    )
    for _ in range(2):
        outcomes_df = migrate.migrate_export(store, export.legacy_rows)
    expected = "ORPHAN MIGRATED ORPHAN MIGRATED TOO_LONG MIGRATED DUPLICATE DUPLICATE"
    assert values(outcomes_df.orderBy("line_id"), "outcome") == expected.split()
    assert [store.read(table.name).count() for table in LEDGER_TABLES] == [
        1,
        1,
        0,
        1,
        0,
    ]
    assert (
        index_by_key(store.read(migrate.QUARANTINE), "line_id", "reason")[5]
        == "full_name: LENGTH"
    )


def test_loosely_typed_tables_migrate_to_strict_types(spark, store):
    schema = "customer_id int, full_name string, email string, joined_date string, credit_limit double, is_active int"
    legacy_df = literal_rows(
        spark,
        [(1, "A", "a", "2024-02-29", 0.1 + 0.9, 0), (2, "B", "b", "soon", 1.0, 1)],
        schema,
    )
    migrate.migrate_export(store, migrate.to_export_lines({"customers": legacy_df}))
    assert values(store.read("customers")) == [
        (1, "A", "a", None, None, date(2024, 2, 29), 1, False)
    ]


def test_incremental_trend_refresh_matches_full_rebuild(spark, store):
    rows = [{"txn_date": f"2026-0{month}-10"} for month in (1, 3, 4)] + [
        {"account_id": 2, "txn_date": None}
    ]
    populate_store(store, bank(spark, rows, customers=[{}, {}], accounts=[{}]))
    trends.refresh_trends(store)

    # The new account is assigned id 2, which an existing transaction already references.
    account = {"record_id": 2, "target_table": "accounts", "customer_id": 2}
    account["payload"] = '{"account_type": "LOAN", "account_number": "L"}'
    load.load_inbox(
        store,
        make_dataframe(
            spark, INBOX, [make_inbox_transaction(1, txn_date="2026-02-01"), account]
        ),
        AS_OF,
        [ACCOUNTS, TRANSACTIONS],
    )
    compact(store)
    assert index_by_key(trends.refresh_trends(store), "month", "action") == {
        "2026-01": "UNCHANGED",
        "2026-02": "INSERTED",
        "2026-03": "UPDATED",
        "2026-04": "UNCHANGED",
        None: "INSERTED",
    }
    assert set(values(trends.refresh_trends(Store(spark, store.root)), "action")) == {
        "UNCHANGED"
    }
    assert row_multiset(store.read(trends.TRENDS)) == row_multiset(
        Analysis(store.tables(), AS_OF).trends
    )
    assert store.parts(TRANSACTIONS.name) == dict.fromkeys(
        ("2026-01", "2026-02", "2026-03", "2026-04", "none"), 1
    )
    assert store.parts(ACCOUNTS.name) == {None: 1}


def test_new_rows_are_partitioned_by_month_and_read_with_predicate_pushdown(
    spark, store, as_if_large, settings
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    populate_store(store, bank(spark, [{}] * 40, accounts=[{}]))
    load.load_inbox(
        store,
        make_dataframe(
            spark, INBOX, [make_inbox_transaction(7), make_inbox_transaction(8)]
        ),
        AS_OF,
        only=[TRANSACTIONS],
    )
    assert store.parts(TRANSACTIONS.name) == {"2026-01": 1, "2026-06": 1}
    assert "GreaterThanOrEqual(transaction_id,41)" in get_executed_plan(
        load.with_record_ids(store, TRANSACTIONS)
    )
    unprocessed_df = filter_unprocessed(
        make_dataframe(spark, INBOX, [make_inbox_transaction(9)]),
        store.read(load.OUTCOMES),
        "record_id",
    )
    assert (
        "GreaterThanOrEqual(record_id,9)"
        in unprocessed_df._jdf.queryExecution().executedPlan().toString()
    )
