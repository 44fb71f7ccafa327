"""Tests for reports, customer segments, approximate aggregations and report publishing."""

from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tellerworks.analysis import Analysis
from tellerworks.jobs.publish import REPORTS, run_reports
from tellerworks.queries import dashboard, reports
from tellerworks.sources.store import Store
from tests.rows import AS_OF, row_multiset, bank, index_by_key, connect_duckdb, values


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_bank, data_dir) -> str:
    return awkward_bank if request.param == "awkward" else str(data_dir / "sf0.1")


def test_segment_boundaries(spark):
    transactions = [
        {"account_id": account_id, "txn_date": AS_OF - timedelta(days=days_inactive)}
        for account_id, days_inactive in ((1, 90.9), (2, 91))
    ]
    accounts = [
        {"customer_id": customer_id, "balance": balance}
        for customer_id, balance in enumerate((0, 0, 999, 1000), start=1)
    ]
    segments_df = Analysis(
        bank(spark, transactions, customers=[{}] * 5, accounts=accounts), AS_OF
    ).segments
    assert index_by_key(
        segments_df, "customer_id", "segment", "recommended_action"
    ) == {
        1: ("AT RISK", "Standard engagement"),
        2: ("CHURNED", "Send re-engagement offer"),
        3: ("AT RISK", "Standard engagement"),
        4: ("STABLE", "Standard engagement"),
    }


def test_month_with_only_failed_transactions_has_zero_totals(spark):
    rows = [
        {"txn_date": None},
        {"txn_date": "2026-01-31", "status": "FAILED"},
        {"txn_date": "2026-04-01", "amount": 7},
    ]
    trends_df = Analysis(bank(spark, rows, customers=[{}], accounts=[{}]), AS_OF).trends
    assert index_by_key(trends_df, "month", "txn_count", "savings_mom_change") == {
        None: (1, None),
        "2026-01": (0, 10),
        "2026-04": (1, -7),
    }


@pytest.mark.parametrize(
    "query",
    [dashboard.customer_cash_flow, dashboard.savings_curves, dashboard.factor_profile],
)
def test_cohort_filter_does_not_duplicate_customers(spark, awkward_bank, query):
    cohort_df = spark.range(40).selectExpr("id % 20 AS customer_id")
    assert row_multiset(query(spark, awkward_bank, cohort_df)) == row_multiset(
        query(spark, awkward_bank).where("customer_id < 20")
    )


def test_reports_are_written_sorted_and_overwritten_on_rerun(
    spark, awkward_bank, data_dir, tmp_path
):
    run_reports(spark, str(data_dir / "sf0.001"), str(tmp_path), AS_OF)
    row_counts = index_by_key(
        run_reports(spark, awkward_bank, str(tmp_path), AS_OF), "report", "row_count"
    )
    store = Store(spark, str(tmp_path))
    sort_keys = {
        "expense_ratio": lambda row: row["rank_highest_spender"],
        "overspend_months": lambda row: -row["overspend_amount"],
        "net_worth": lambda row: row["wealth_rank"],
        "loan_delinquency": lambda row: row["customer_id"],
        "category_growth": lambda row: (row["category_name"], row["month"] or ""),
    }
    for name in REPORTS:
        [output_dir] = store.folders(name)
        rows = pq.read_table(
            sorted(Path(output_dir.removeprefix("file:")).glob("part-*"))
        ).to_pylist()
        assert len(rows) == row_counts[name]
        assert rows == sorted(rows, key=sort_keys[name])
    assert set(values(store.read("net_worth"), "full_name")) == {
        "Ann",
        " Ann",
        'Ø, "Jr"',
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    debits_sql = (
        "FROM ledger_transactions WHERE status = 'COMPLETED' AND txn_type = 'DEBIT'"
    )
    amounts_by_category = dict(
        connect_duckdb(folder)
        .sql(f"SELECT category_id, list(amount) {debits_sql} GROUP BY ALL")
        .fetchall()
    )
    actual = values(reports.approx_debit_quantiles(spark, folder))
    assert len(actual) == 4 * len(amounts_by_category)
    for category_id, percentile, count, amount in actual:
        category_amounts = amounts_by_category[category_id]
        assert count == len(category_amounts) and amount in category_amounts
        assert (
            sum(other < amount for other in category_amounts)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(other <= amount for other in category_amounts)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_approx_active_customers_are_within_tolerance_for_all_grouping_sets(
    spark, folder
):
    rows = connect_duckdb(folder).sql(
        """
        SELECT strftime(txn_date, '%Y-%m'), coalesce(channel, 'UNKNOWN'), customer_id
        FROM ledger_transactions JOIN accounts USING (account_id) WHERE status = 'COMPLETED' AND txn_date NOT NULL"""
    )
    customers_by_group = defaultdict(list)
    for month, channel, customer_id in rows.fetchall():
        for group_key in (
            (month, channel),
            (month, "ALL"),
            ("ALL", channel),
            ("ALL", "ALL"),
        ):
            customers_by_group[group_key].append(customer_id)
    actual = values(reports.approx_active_customers(spark, folder))
    assert len(actual) == len(customers_by_group)
    for month, channel, count, estimate in actual:
        assert count == len(customers_by_group[month, channel])
        assert estimate == pytest.approx(
            len(set(customers_by_group[month, channel])), rel=0.02, abs=1
        )


def test_approx_top_merchants_include_heavy_hitters_and_exclude_infrequent_merchants(
    spark, folder
):
    debit_counts = dict(
        connect_duckdb(folder)
        .sql(
            "FROM ledger_transactions WHERE status = 'COMPLETED' AND txn_type = 'DEBIT' AND merchant_name NOT NULL"
        )
        .aggregate("merchant_name, count(*)")
        .fetchall()
    )
    total = sum(debit_counts.values())
    actual = index_by_key(
        reports.approx_top_merchants(spark, folder),
        "merchant_name",
        "estimated_debits",
        "total_debits",
    )
    assert {
        name for name, count in debit_counts.items() if count >= 0.005 * total
    } <= set(actual)
    for name, metrics in actual.items():
        assert debit_counts[name] >= 0.004 * total
        assert metrics == (pytest.approx(debit_counts[name], abs=0.001 * total), total)
