"""Tests of data quality checks, reports and dashboard datasets on small inputs with hand-calculated results."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tellerworks.analysis import Analysis
from tellerworks.jobs.ledger import compare_table_counts
from tellerworks.jobs.market import get_recent_runs
from tellerworks.operators import (
    audit,
    cash_flow,
    constraints,
    flags,
    recurring,
    reports,
    tuning,
)
from tellerworks.operators.balances import balance_history
from tellerworks.operators.market import feeds
from tellerworks.operators.market.lots import realized_gains
from tellerworks.schema import TRADES
from tests.feeds import make_inbox_transaction, make_quote_response
from tests.rows import AS_OF, row_multiset, bank, index_by_key, make_dataframe, values


@pytest.fixture(scope="module")
def small(spark) -> Analysis:
    """Customer 1 saves, customer 2 overspends abroad on a card, and customer 3 has no account."""
    transactions = [
        {
            "txn_date": "2026-05-05",
            "amount": 1000,
            "txn_type": "CREDIT",
            "category_id": 3,
        },
        {"txn_date": "2026-05-09", "amount": 200, "category_id": 1},
        {"txn_date": "2026-06-09", "amount": 150, "category_id": 1},
        {"txn_date": "2026-06-10", "amount": 999, "category_id": 1, "status": "FAILED"},
        {
            "account_id": 2,
            "txn_date": "2026-06-01",
            "amount": 100,
            "txn_type": "CREDIT",
        },
        {
            "account_id": 2,
            "txn_date": "2026-06-02",
            "amount": 400,
            "category_id": 2,
            "merchant_country": "FR",
        },
        {"account_id": 9, "txn_date": None, "amount": 7},
    ]
    tables = {
        "customers": [{}, {"credit_limit": 1000}, {}],
        "accounts": [
            {"account_type": "SAVINGS", "balance": 1200, "opened_date": "2010-01-01"},
            {
                "customer_id": 2,
                "account_type": "CREDIT",
                "balance": -800,
                "opened_date": "2026-01-01",
            },
        ],
        "categories": [
            {"category_name": "Food"},
            {"category_name": "Travel"},
            {"category_type": "INCOME"},
        ],
        "loan_payments": [{"account_id": 2}] * 2
        + [{"account_id": 2, "status": "OVERDUE", "amount_paid": 0}],
        "fraud_reviews": [
            {"transaction_id": txn_id, "is_confirmed_fraud": True}
            for txn_id in (6, 2, 99)
        ],
    }
    return Analysis(bank(spark, transactions, **tables), AS_OF)


def test_cash_flows(small):
    customer_months = small.customer_months
    customers = small.ledger.customers
    assert set(values(cash_flow.portfolio_cash_flow(small.ledger.transactions))) == {
        ("2026-05", 1000, 200),
        ("2026-06", 100, 550),
        (None, 0, 7),
    }
    assert sorted(
        values(
            cash_flow.customer_cash_flow(customer_months, customers).drop("full_name")
        )
    ) == [(1, "2026-05", 1000, 200), (1, "2026-06", 0, 150), (2, "2026-06", 100, 400)]
    overspend_df = cash_flow.overspend_months(customer_months, customers)
    assert values(overspend_df, "customer_id", "month", "overspend_amount") == [
        (2, "2026-06", 300),
        (1, "2026-06", 150),
    ]


def test_profiles(small):
    columns = (
        "loan_decision",
        "segment",
        "savings_rate_pct",
        "net_worth",
        "total_unpaid",
        "overspend_months",
    )
    assert index_by_key(small.profiles, "customer_id", *columns) == {
        1: ("APPROVED", "GROWING", 65, 1200, None, 1),
        2: ("DECLINE — POOR CREDIT", "AT RISK", -300, -800, 100, 1),
        3: ("APPROVED", None, None, None, None, 0),
    }


def test_rule_precision_and_threshold_sweep(small):
    ledger = small.ledger
    assert sorted(
        values(
            flags.rule_precision(small.flags, ledger.transactions, ledger.fraud_reviews)
        )
    ) == [
        ("FOREIGN_TRANSACTION", 1, 1, 1, 1.0, 0.5),
        ("SPENDING_EXCEEDS_INCOME", 1, 0, 0, None, 0.0),
    ]
    grid = tuning.ThresholdGrid(
        (1, 1.25),
        (3.99, 4),
        dormant_days=(31, 3),
        burst_seconds=(9_000,),
        burst_others=(0, 1),
    )
    assert set(
        values(
            tuning.threshold_sweep(
                ledger.transactions, ledger.accounts, ledger.fraud_reviews, grid
            )
        )
    ) == {
        ("LARGE_TRANSACTION", 1, None, 1, 1, 1, 1.0, 0.5),
        ("LARGE_TRANSACTION", 1.25, None, 0, 0, 0, None, 0.0),
        ("SPENDING_EXCEEDS_INCOME", Decimal("3.99"), None, 1, 1, 1, 1.0, 0.5),
        ("SPENDING_EXCEEDS_INCOME", 4, None, 0, 0, 0, None, 0.0),
        ("DORMANT_ACCOUNT_ACTIVITY", 3, None, 2, 1, 1, 1.0, 0.5),
        ("DORMANT_ACCOUNT_ACTIVITY", 31, None, 0, 0, 0, None, 0.0),
        ("VELOCITY_FRAUD", 9_000, 0, 6, 2, 2, 1.0, 1.0),
        ("VELOCITY_FRAUD", 9_000, 1, 0, 0, 0, None, 0.0),
        ("FOREIGN_TRANSACTION", None, None, 1, 1, 1, 1.0, 0.5),
    }


def test_double_entry_reconciliation(spark):
    legs = {"a": [10, -10], "b": [10, -9], "c": [10], "d": [5, 5, -10], "e": [-1, -1]}
    rows = [
        {
            "reference_id": reference,
            "amount": abs(amount),
            "txn_type": "DEBIT" if amount > 0 else "CREDIT",
        }
        for reference in legs
        for amount in legs[reference]
    ]
    findings = audit.reconcile_references(
        bank(spark, [*rows, {"reference_id": "a", "status": "FAILED"}]).transactions
    )
    assert index_by_key(findings, "reference_id", "finding") == {
        "a": "BALANCED",
        "b": "UNEQUAL",
        "c": "SINGLE",
        "d": "IRREGULAR",
        "e": "IRREGULAR",
    }


def test_inbox_defaults_and_constraint_violations(spark):
    record = make_inbox_transaction(
        1,
        account_id=None,
        amount="1,5",
        channel="pos",
        merchant_country=None,
        txn_date="2026-02-30",
    )
    inbox = bank(
        spark,
        ledger_inbox=[record, record, make_inbox_transaction(2, status="PENDING")],
    ).inbox
    assert set(
        values(constraints.inbox_defaults(inbox, AS_OF).drop("target_table"))
    ) == {
        (1, "txn_date", "BAD", None),
        (1, "merchant_country", "EXPLICIT_NULL", None),
        (1, "status", "DEFAULT", "COMPLETED"),
        (2, "txn_date", "DEFAULT", "2026-06-30 18:00:00"),
        (2, "merchant_country", "DEFAULT", "US"),
        (2, "status", "GIVEN", "PENDING"),
    }
    assert index_by_key(constraints.inbox_violations(inbox), "column_name", "rule") == {
        "account_id": "NOT_NULL",
        "txn_date": "TYPE",
        "amount": "TYPE",
        "channel": "ALLOWED",
    }


def test_duplicate_key_check_compares_ids_numerically_and_strings_exactly(spark):
    rows = [
        {"customer_id": 7, "email": "a"},
        {"customer_id": "+07", "email": "A"},
        {"email": "A"},
        {"email": "A"},
    ]
    export = bank(
        spark,
        legacy_rows=[
            {"source_table": "customers", "payload": json.dumps(row)} for row in rows
        ],
    )
    assert sorted(
        values(constraints.find_duplicate_keys(export.legacy_rows).drop("source_table"))
    ) == [("customer_id", "7", 2, 1), ("email", "A", 3, 2)]


def test_foreign_key_violations_and_row_count_changes(spark, small):
    assert sorted(values(constraints.find_foreign_key_violations(small.ledger))) == [
        ("fraud_reviews", 3, "transaction_id", 99),
        ("ledger_transactions", 7, "account_id", 9),
    ]
    counts = set(
        values(
            compare_table_counts(
                bank(spark, [{}, {}], customers=[{}] * 3), small.ledger
            )
        )
    )
    assert {
        ("ledger_transactions", 2, 5, 7),
        ("customers", 3, 0, 3),
        ("accounts", 0, 2, 2),
    } < counts


def test_recent_runs_are_ordered_by_id_and_feed_health_tracks_valid_responses(spark):
    run_log = [
        {"log_id": 3 * day, "run_time": f"2026-06-{30 - day}"} for day in range(1, 8)
    ]
    valid_quote = {**make_quote_response("ABC", "1"), "fetched_at": "2026-06-01"}
    invalid_quote = {**make_quote_response("ABC", "n/a"), "response_id": 2}
    tables = bank(
        spark,
        api_run_log=run_log,
        market_responses=[valid_quote, invalid_quote, invalid_quote],
    )
    assert values(get_recent_runs(tables.run_log), "place", "log_id") == [
        (1, 21),
        (2, 18),
        (3, 15),
        (4, 12),
        (5, 9),
    ]
    assert values(feeds.feed_health(tables.market_responses)) == [
        ("quote", "ABC", 2, 1, datetime(2026, 6, 30), datetime(2026, 6, 1))
    ]


def test_balance_history_is_derived_backwards_to_account_opening(spark):
    transactions = [
        {"txn_date": "2026-04-20 23:59", "amount": 999},
        {"txn_date": "2026-04-28 12:00", "amount": 130},
        {"txn_date": "2026-06-30 23:59", "amount": 15, "txn_type": "CREDIT"},
        {"txn_date": "2026-08-01", "amount": 85},
        {"txn_date": None},
        {"txn_date": "2026-05-05", "status": "FAILED"},
    ]
    accounts = [
        {"account_type": "CREDIT", "balance": -100, "opened_date": "2026-04-21"}
    ]
    accounts += [
        {"balance": None, "opened_date": "2026-06-30"},
        {"opened_date": "2026-07-01"},
    ]
    ledger = bank(
        spark, transactions, customers=[{"credit_limit": 900}], accounts=accounts
    )
    assert sorted(
        values(balance_history(ledger, date(2026, 3, 1), date(2026, 6, 30)))
    ) == [
        (1, "2026-04", -30, -30, 61, 3, Decimal("3.33")),
        (1, "2026-05", -30, -30, -30, 31, Decimal("3.33")),
        (1, "2026-06", -15, -30, Decimal("-29.50"), 30, Decimal("1.67")),
        (2, "2026-06", None, None, None, None, None),
    ]


def test_payments_are_recurring_when_three_of_four_intervals_match_cadence(spark):
    def make_charges(merchant, days_ago, amounts=(5,) * 9):
        timestamps = [AS_OF - timedelta(days=days) for days in days_ago]
        defaults = {"account_id": 1, "merchant_name": merchant, "status": "COMPLETED"}
        return [
            {**defaults, "charged_at": timestamp, "amount": amount}
            for timestamp, amount in zip(timestamps, amounts, strict=False)
        ]

    charges = make_charges(
        " GYM", (50, 44, 36, 29, 29), (9, 8, 9, 9, 1)
    ) + make_charges("Paper", (130, 103, 69))
    charges += make_charges("Cafe", (30, 23, 16, 1)) + make_charges("Twice", (7, 0, -7))
    ledger = bank(
        spark,
        [{"merchant_name": "gym", "txn_date": "2026-06-14", "amount": 9}],
        merchant_charges=charges,
    )
    payment_days_df = recurring.payment_days(
        ledger.transactions, ledger.merchant_charges, AS_OF
    )
    assert sorted(
        values(
            recurring.recurring_payments(payment_days_df, AS_OF).drop(
                "account_id", "first_date"
            )
        )
    ) == [
        ("gym", "WEEKLY", 5, date(2026, 6, 14), 9, 8, date(2026, 5, 25), False),
        ("paper", "MONTHLY", 3, date(2026, 4, 22), 5, None, None, True),
    ]


def test_realized_gains_use_fifo_lot_matching(spark, as_if_large):
    orders = [
        ("A", "BUY", 3, 10, "2026-06-02"),
        ("A", "BUY", 1, 1, None),
        ("A", "SELL", 2, "0.05", "2026-06-01 23:00"),
        ("A", "SELL", "2.5", 50, "2026-06-12"),
        ("B", "BUY", 2, 8, "2026-06-01"),
    ]
    columns = ("symbol", "side", "quantity", "fill_price", "trade_time")
    trades = make_dataframe(
        spark, TRADES, [dict(zip(columns, order, strict=True)) for order in orders]
    )
    priced_trades = trades.selectExpr(
        "*",
        "CAST(fill_price AS decimal(12,2)) AS amount",
        "string(NULL) AS skip_reason",
    )
    assert set(
        row_multiset(realized_gains(priced_trades).drop("account_id", "symbol"))
    ) == {
        (2, 3, 1, 1, Decimal("0.03"), Decimal("-0.97"), None),
        (1, 3, 1, Decimal("3.33"), Decimal("0.03"), Decimal("-3.30"), -1),
        (1, 4, 2, Decimal("6.67"), 40, Decimal("33.33"), 10),
        (None, 4, 0.5, None, 10, None, None),
        (5, None, 2, 8, None, None, None),
    }
