"""Test credit factors at their boundary values and against a small hand-calculated example."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tellerworks.analysis import Analysis
from tellerworks.operators import credit, reports
from tests.rows import AS_OF, row_multiset, bank, index_by_key, populate_store, values

# (customer id, account type, balance, opened date, 2024 postings). Credits are positive and debits are negative.
EXAMPLE_ACCOUNTS = [
    (
        1,
        "CHECKING",
        "4250.75",
        "2021-01-10",
        "01-01 5000, 01-03 -120.50, 01-05 -1500, 01-07 -45, 01-12 -15.99, "
        "02-01 5000, 02-04 -98.30, 02-14 -250, 03-01 5000, 03-10 -800",
    ),
    (1, "SAVINGS", "12000", "2021-01-10", ""),
    (
        2,
        "CHECKING",
        "8900.50",
        "2020-06-05",
        "01-02 9500, 01-05 -2200, 01-06 -200, 02-02 9500, 03-02 9500",
    ),
    (2, "CREDIT", "-2300", "2020-06-05", "01-15 -450, 01-20 -89.99, 02-10 -500"),
    (2, "LOAN", "-15000", "2021-03-01", "02-15 -850"),
    (
        3,
        "CHECKING",
        "1200",
        "2022-03-18",
        "01-03 2800, 01-05 -1100, 01-08 -180, 01-15 -120, 02-03 2800, "
        "02-20 -350, 03-03 2800",
    ),
    (3, "SAVINGS", "500", "2022-03-18", ""),
    (
        4,
        "CHECKING",
        "22000",
        "2019-09-01",
        "01-02 18000, 01-05 -3500, 01-10 3500, 01-31 425, 02-02 18000, 02-20 -4200",
    ),
    (4, "SAVINGS", "85000", "2019-09-01", ""),
    (
        5,
        "CHECKING",
        "320",
        "2023-02-14",
        "02-14 2200, 02-16 -900, 02-18 -85, 03-14 2200, 03-20 -75",
    ),
]
EXAMPLE_INSTALMENTS = [
    ("PAID", 850, 0),
    ("PAID", 850, 0),
    ("PAID", 850, 3),
    ("PAID", 850, 5),
    ("PARTIAL", 500, 0),
    ("OVERDUE", 0, 15),
]


@pytest.fixture(scope="module")
def worked(spark) -> Analysis:
    accounts, transactions = [], []
    for account_id, (
        customer_id,
        account_type,
        balance,
        opened_date,
        postings,
    ) in enumerate(EXAMPLE_ACCOUNTS, start=1):
        accounts.append(
            {
                "customer_id": customer_id,
                "account_type": account_type,
                "balance": balance,
                "opened_date": opened_date,
            }
        )
        for month_day, amount in (
            posting.split() for posting in postings.split(", ") if posting
        ):
            txn_type = "DEBIT" if amount.startswith("-") else "CREDIT"
            transactions.append(
                {
                    "account_id": account_id,
                    "txn_date": f"2024-{month_day}",
                    "amount": amount.lstrip("-"),
                    "txn_type": txn_type,
                }
            )
    ledger = bank(
        spark,
        transactions,
        customers=[
            {"credit_limit": limit} for limit in (8000, 12000, 5000, 15000, 3000)
        ],
        accounts=accounts,
        loan_payments=[
            {
                "account_id": 5,
                "amount_due": 850,
                "status": status,
                "amount_paid": amount_paid,
                "days_late": days_late,
            }
            for status, amount_paid, days_late in EXAMPLE_INSTALMENTS
        ],
    )
    return Analysis(ledger, datetime(2026, 6, 1))


def test_decisions_match_worked_example(worked):
    assert index_by_key(
        worked.decisions,
        "customer_id",
        "credit_score",
        "credit_grade",
        "fraud_risk_level",
        "loan_decision",
    ) == {
        1: (755, "EXCELLENT", "MEDIUM RISK", "APPROVED"),
        2: (678, "GOOD", "CLEAN", "APPROVED"),
        3: (743, "GOOD", "CLEAN", "APPROVED"),
        4: (755, "EXCELLENT", "CLEAN", "APPROVED"),
        5: (732, "GOOD", "CLEAN", "APPROVED"),
    }
    assert index_by_key(
        worked.scores, "customer_id", *(factor.column for factor in credit.FACTORS)
    )[2] == (50, 85, 85, 80, 50)


def test_reports_match_worked_example(worked):
    ratios_df = reports.expense_ratio(worked.customer_months, worked.ledger.customers)
    assert [str(pct) for pct in values(ratios_df, "expense_ratio_pct")] == [
        "24.09",
        "20.83",
        "19.29",
        "18.87",
        "15.05",
    ]
    assert values(worked.delinquency)[0][2:] == (6, 4, Decimal("66.7"), 15, 1200)
    columns = ("customer_id", "total_assets", "total_txns")
    assert index_by_key(worked.segments, *columns)[1] == (Decimal("16250.75"), 10)
    assert index_by_key(worked.dashboard_segments, *columns)[1] == (
        Decimal("163522.50"),
        30,
    )


def make_account_per_customer(count: int) -> list[dict]:
    return [{"customer_id": customer_id} for customer_id in range(1, count + 1)]


def test_payment_penalties_accumulate_and_score_is_clamped_at_zero(spark):
    payments = [
        {"account_id": account_id, "days_late": days}
        for account_id, days in enumerate((29, 30, 59, 60, None), start=1)
    ]
    payments += [{"account_id": 6, "status": "OVERDUE", "days_late": 60}] * 2
    ledger = bank(spark, accounts=make_account_per_customer(7), loan_payments=payments)
    history_df = credit.payment_history(ledger.accounts, ledger.loan_payments).orderBy(
        "customer_id"
    )
    assert values(history_df, "payment_score", "on_time_payments") == [
        (95, 1),
        (85, 1),
        (85, 1),
        (70, 1),
        (100, 1),
        (0, 0),
        (100, 0),
    ]


def test_utilization_is_banded_before_rounding(spark):
    cards = [(1, -10_000), (2, -10_001), (3, -300), (3, 300), (4, -1), (5, -1)]
    ledger = bank(
        spark,
        customers=[
            {"credit_limit": limit} for limit in (100_000, 100_000, 1000, None, None)
        ],
        accounts=[
            {"customer_id": 5},
            *(
                {"customer_id": c, "account_type": "CREDIT", "balance": b}
                for c, b in cards
            ),
        ],
    )
    utilization_df = credit.credit_utilization(
        ledger.accounts, ledger.customers
    ).orderBy("customer_id")
    assert values(utilization_df, "utilization_pct", "utilization_score") == [
        (10, 100),
        (10, 85),
        (30, 85),
        (None, 20),
        (0, 80),
    ]


def test_recent_activity_window_starts_at_midnight_and_has_no_upper_bound(spark):
    txn_dates = ("2026-04-01", "2026-03-31 23:59:59.999999", "2027-01-01", None)
    rows = [
        {"account_id": account_id, "txn_date": txn_date}
        for account_id, txn_date in enumerate(txn_dates, start=1)
    ]
    ledger = bank(spark, rows, accounts=make_account_per_customer(4))
    activity_df = credit.recent_activity(
        ledger.accounts, ledger.transactions, AS_OF
    ).orderBy("customer_id")
    assert values(activity_df, "txns_last_90_days", "activity_score") == [
        (1, 40),
        (0, 50),
        (1, 40),
        (0, 50),
    ]


def test_score_history_is_point_in_time_correct(spark):
    ledger = bank(
        spark,
        [{"txn_date": "2026-03-01", "txn_type": "CREDIT"}],
        customers=[{}],
        accounts=[{"opened_date": "2026-02-01"}],
    )
    history_df = credit.credit_score_history(
        ledger, [date(2026, month, 1) for month in (2, 3, 4)]
    ).orderBy("score_date")
    assert values(history_df, "credit_score", "score_change") == [
        (693, None),
        (695, 2),
        (722, 27),
    ]


def test_scoring_stored_ledger_prunes_old_month_partitions(spark, store):
    txn_dates = ("2026-03-31", "2026-04-01", "2027-01-01", None)
    ledger = bank(
        spark,
        [{"txn_date": txn_date} for txn_date in txn_dates],
        customers=[{}],
        accounts=[{}],
    )
    populate_store(store, ledger)
    scores_df = credit.credit_scores(store.tables(), AS_OF)
    assert not any("part=2026-03" in path for path in scores_df.inputFiles())
    assert row_multiset(scores_df) == row_multiset(credit.credit_scores(ledger, AS_OF))
