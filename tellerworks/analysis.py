"""DataFrames derived from a ledger snapshot, and the named SQL views that expose them."""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.operators import (
    cash_flow,
    credit,
    fraud,
    reports,
    risk,
    savings,
    segments,
)
from tellerworks.sources.tables import Tables


class Analysis:
    """Lazy DataFrames derived from `ledger` at a point in time.

    Assign to an attribute to replace its computation with a stored result: after `analysis.flags = stored`,
    the summary and the decisions read the stored flags instead of rerunning the rules.
    """

    def __init__(self, ledger: Tables, as_of: datetime):
        self.ledger = ledger
        self.as_of = as_of

    @cached_property
    def scores(self) -> DataFrame:
        return credit.credit_scores(self.ledger, self.as_of)

    @cached_property
    def account_months(self) -> DataFrame:
        return segments.activity_months(self.ledger.transactions)

    @cached_property
    def flags(self) -> DataFrame:
        return fraud.apply_rules(
            self.ledger.transactions, self.ledger.accounts, months=self.account_months
        )

    @cached_property
    def fraud_summary(self) -> DataFrame:
        return risk.fraud_summary(self.ledger.customers, self.flags)

    @cached_property
    def decisions(self) -> DataFrame:
        return risk.loan_decisions(self.scores, self.fraud_summary)

    @cached_property
    def customer_months(self) -> DataFrame:
        return cash_flow.customer_months(self.account_months, self.ledger.accounts)

    @cached_property
    def trends(self) -> DataFrame:
        return cash_flow.monthly_trends(self.customer_months, self.ledger.customers)

    @cached_property
    def projection(self) -> DataFrame:
        return savings.savings_projection(self.ledger.accounts, self.ledger.customers)

    @cached_property
    def segments(self) -> DataFrame:
        """Customer segments based on accurate totals, without join fan-out."""
        return self._segments(fan_out=False)

    @cached_property
    def dashboard_segments(self) -> DataFrame:
        """Customer segments based on totals inflated by join fan-out, matching the existing dashboard."""
        return self._segments(fan_out=True)

    @cached_property
    def delinquency(self) -> DataFrame:
        return reports.loan_delinquency(
            self.ledger.customers, self.ledger.accounts, self.ledger.loan_payments
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """One wide record per customer. Each input has one row per customer, so the joins do not fan out."""
        overspent = cash_flow.overspend_months(
            self.customer_months, self.ledger.customers
        )
        profiles = self.decisions.select(
            "customer_id",
            "full_name",
            "credit_score",
            "fraud_risk_level",
            "loan_decision",
        )
        for metrics in (
            self.segments.select(
                "customer_id", "segment", "recommended_action", "savings_rate_pct"
            ),
            reports.balance_sheets(self.ledger.accounts).select(
                "customer_id", "net_worth"
            ),
            self.delinquency.select("customer_id", "pct_problematic", "total_unpaid"),
            overspent.groupBy("customer_id").agg(
                F.count("*").alias("overspend_months")
            ),
        ):
            profiles = profiles.join(metrics, "customer_id", "left")
        return profiles.fillna({"overspend_months": 0})

    def _segments(self, fan_out: bool) -> DataFrame:
        ledger = self.ledger
        return segments.customer_segments(
            ledger.customers, ledger.accounts, self.account_months, self.as_of, fan_out
        )

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Register the named views (default: all of `VIEWS`) as temp views, replacing any with the same names."""
        for name in VIEWS if names is None else names:
            VIEWS[name](self).createOrReplaceTempView(name)


View = Callable[[Analysis], DataFrame]

RISK_VIEWS: dict[str, View] = {
    "v_payment_history": lambda a: credit.payment_history(
        a.ledger.accounts, a.ledger.loan_payments
    ),
    "v_credit_utilization": lambda a: credit.credit_utilization(
        a.ledger.accounts, a.ledger.customers
    ),
    "v_account_age": lambda a: credit.account_age(a.ledger.accounts, a.as_of),
    "v_credit_mix": lambda a: credit.credit_mix(a.ledger.accounts),
    "v_recent_activity": lambda a: credit.recent_activity(
        a.ledger.accounts, a.ledger.transactions, a.as_of
    ),
    "v_credit_scores": lambda a: a.scores,
    "v_fraud_summary": lambda a: a.fraud_summary,
    "v_customer_risk_dashboard": lambda a: a.decisions,
}
REPORT_VIEWS: dict[str, View] = {
    "v_monthly_trends": lambda a: a.trends,
    "v_savings_projections": lambda a: a.projection,
    "v_customer_segments": lambda a: a.dashboard_segments,
}
VIEWS = RISK_VIEWS | REPORT_VIEWS
