"""Boundary tests for the lending policy and credit scoring tiers, with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tellerworks.operators import credit, lending, risk
from tellerworks.plans.frames import literal_rows
from tests.rows import AS_OF, bank, index_by_key, values

FLAGS_BY_LEVEL = {
    "CLEAN": [],
    "LOW RISK": ["MEDIUM"] * 5 + ["LOW"],
    "MEDIUM RISK": ["HIGH", "MEDIUM"],
    "HIGH RISK": ["HIGH", "HIGH"],
    "CRITICAL RISK": ["CRITICAL"],
}
CREDIT_ONLY_DECISIONS = [
    "DECLINE — POOR CREDIT",
    "CONDITIONAL APPROVAL",
    "CONDITIONAL APPROVAL",
    "APPROVED",
]


@pytest.fixture(scope="module")
def decided(spark):
    """Return scores and loan decisions for one customer per risk level on each side of both score thresholds."""
    cases = list(
        enumerate(
            [
                (level, score)
                for level in FLAGS_BY_LEVEL
                for score in (579, 580, 669, 670)
            ],
            start=1,
        )
    )
    flag_rows = [
        (customer_id, "RULE", severity)
        for customer_id, (level, _) in cases
        for severity in FLAGS_BY_LEVEL[level]
    ]
    flags_df = literal_rows(
        spark, flag_rows, "customer_id long, flag_type string, severity string"
    )
    factor_scores = zip(
        (factor.column for factor in credit.FACTORS), (70, 65, 25, 40, 40), strict=True
    )
    constant_columns = {
        "full_name": "",
        "credit_grade": "",
        "composite_score": 0,
        **dict(factor_scores),
    }
    score_rows = [(customer_id, score) for customer_id, (_, score) in cases]
    scores_df = literal_rows(spark, score_rows, "customer_id long, credit_score int")
    scores_df = scores_df.withColumns(
        {name: F.lit(value) for name, value in constant_columns.items()}
    )
    return scores_df, risk.loan_decisions(
        scores_df,
        risk.fraud_summary(bank(spark, customers=[{}] * 20).customers, flags_df),
    )


def test_all_five_risk_levels_and_six_decisions(decided):
    decisions_by_level = {}
    for level, decision in values(
        decided[1].orderBy("customer_id"), "fraud_risk_level", "loan_decision"
    ):
        decisions_by_level.setdefault(level, []).append(decision)
    assert list(decisions_by_level.items()) == [
        ("CLEAN", CREDIT_ONLY_DECISIONS),
        ("LOW RISK", CREDIT_ONLY_DECISIONS),
        ("MEDIUM RISK", CREDIT_ONLY_DECISIONS),
        ("HIGH RISK", ["DECLINE — HIGH RISK", *["MANUAL REVIEW REQUIRED"] * 3]),
        ("CRITICAL RISK", ["DECLINE — FREEZE ACCOUNT"] * 4),
    ]


def test_weakest_factor_is_reported_only_for_credit_based_decisions(decided):
    columns = ("decided_by", "points_short", "weakest_factor", "points_lost")
    reasons = index_by_key(lending.decision_reasons(*decided), "customer_id", *columns)
    assert 4 not in reasons
    assert reasons[11] == ("CREDIT", 1, "Account age", Decimal("61.875"))
    assert reasons[13] == ("BOTH", 91, "Account age", Decimal("61.875"))
    assert reasons[16] == reasons[20] == ("FRAUD", 0, None, None)


def test_account_age_tiers_use_unrounded_365_25_day_years(spark):
    expected = {
        "2019-07-01": ("7.0", 100),
        "2019-07-02": ("7.0", 85),
        "2021-06-30": ("5.0", 85),
        "2021-07-01": ("5.0", 70),
        "2023-07-01": ("3.0", 70),
        "2023-07-02": ("3.0", 50),
        "2025-06-30": ("1.0", 50),
        "2025-07-01": ("1.0", 25),
        "2027-01-01": ("-0.5", 25),
        None: ("None", 25),
    }
    accounts = [
        {"customer_id": customer_id, "opened_date": opened_date}
        for customer_id, opened_date in enumerate(expected)
    ]
    ages_df = credit.account_age(
        bank(spark, accounts=accounts).accounts, AS_OF
    ).orderBy("customer_id")
    assert [
        (str(years), score)
        for years, score in values(ages_df, "years_oldest", "age_score")
    ] == [*expected.values()]


def test_credit_mix_counts_distinct_account_types(spark):
    account_types = ["SAVINGS", "SAVINGS", "LOAN", "CHECKING", "CREDIT"]
    accounts = [
        {"customer_id": num_accounts, "account_type": account_type}
        for num_accounts in (2, 3, 4, 5)
        for account_type in account_types[:num_accounts]
    ]
    assert sorted(
        values(credit.credit_mix(bank(spark, accounts=accounts).accounts))
    ) == [
        (2, 1, "SAVINGS", 40),
        (3, 2, "LOAN,SAVINGS", 60),
        (4, 3, "CHECKING,LOAN,SAVINGS", 80),
        (5, 4, "CHECKING,CREDIT,LOAN,SAVINGS", 100),
    ]


def test_grade_migration_percentages_are_relative_to_previous_grade(spark):
    score_changes = [
        (580, "FAIR", 1),
        (500, "POOR", 0),
        (579, "POOR", 9),
        (749, "GOOD", -1),
        (800, "EXCELLENT", None),
    ]
    schema = "score_date date, credit_score int, credit_grade string, score_change int"
    migration_df = lending.grade_migration(
        literal_rows(
            spark, [(date(2026, 1, 1), *change) for change in score_changes], schema
        )
    )
    assert sorted(values(migration_df.drop("score_date"))) == [
        ("EXCELLENT", "GOOD", 1, 100),
        ("POOR", "FAIR", 1, Decimal("33.3")),
        ("POOR", "POOR", 2, Decimal("66.7")),
    ]


def test_arrears_aging_uses_oldest_overdue_instalment(spark):
    unpaid = {"status": "OVERDUE", "amount_paid": None}
    payments = [
        {**unpaid, "due_date": "2026-04-01"},
        {**unpaid, "due_date": "2026-06-29", "amount_paid": 40},
        {**unpaid, "account_id": 2, "due_date": "2026-06-01"},
        {**unpaid, "account_id": 3, "due_date": "2026-06-30"},
        {"account_id": 4, "amount_paid": 0},
    ]
    aging_df = lending.arrears_aging(
        bank(spark, loan_payments=payments).loan_payments, AS_OF
    )
    assert sorted(values(aging_df)) == [(1, 2, 160, 90, "90+"), (2, 1, 100, 29, "1-29")]


def test_backtest_counts_distinct_borrowers_and_gives_ties_half_weight(spark):
    # Customers 1 to 3 score 695. Two missed instalments bring customer 4 down to 598.
    payments = [
        {"account_id": 1, "due_date": "2026-01-01", "days_late": None},
        {"account_id": 1, "due_date": "2026-04-01", "status": "OVERDUE"},
        {"account_id": 2, "due_date": "2026-03-31", "days_late": 1},
        {"account_id": 2, "due_date": "2026-02-01"},
        {"account_id": 3, "due_date": "2026-02-01", "status": "PENDING"},
    ]
    for due_date in ("2025-11-01", "2025-12-01", "2026-01-01"):
        payments.append({"account_id": 4, "due_date": due_date, "status": "OVERDUE"})
    accounts = [{"customer_id": customer_id} for customer_id in (1, 2, 3, 4)]
    tables = bank(spark, customers=[{}] * 4, accounts=accounts, loan_payments=payments)
    backtest_df = lending.backtest_scores(tables, [date(2026, 1, 1)]).drop("score_date")
    assert sorted(values(backtest_df)) == [
        ("FAIR", 1, 1, 1.0, 0.75),
        ("GOOD", 2, 1, 0.5, 0.75),
    ]
