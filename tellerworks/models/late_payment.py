"""Features and labels for predicting late or missed instalments. Payment history covers only earlier due dates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.models.logistic import build_features
from tellerworks.models.splits import assign_split
from tellerworks.operators.cash_flow import account_owners
from tellerworks.operators.reports import PROBLEM_PAYMENT
from tellerworks.plans.joins import lookup_join

RECENT_DUE_DATES = 3

FEATURES = {
    # Smooth with a prior of 0.5 problem payments in 3 instalments, so that a short history does not look perfect.
    "problem_rate": "4 * (zeroifnull(earlier_problems) + 0.5D) / (zeroifnull(earlier_settled) + 3)",
    "recent_problems": f"least(zeroifnull(recent_problems), {RECENT_DUE_DATES})",
    "record_length": "log1p(earlier_settled)",
    "worst_delay": "log1p(greatest(worst_delay, 0))",
    "instalment_size": "log1p(abs(amount_due))",
    "card_utilization": "least(zeroifnull(try_divide(double(card_debt), abs(double(credit_limit)))), 2)",
}


def late_payment_examples(
    loan_payments: DataFrame, accounts: DataFrame, customers: DataFrame, test_from: date
) -> DataFrame:
    """Build one example per instalment from the borrower's card utilization and history before the due date.

    The borrower is the account's owner, falling back to the account itself if the owner is unknown.
    """
    card_accounts = accounts.where("account_type = 'CREDIT'")
    card_debts = card_accounts.groupBy("customer_id").agg(
        F.sum(F.abs("balance")).alias("card_debt")
    )
    credit_profiles = customers.select("customer_id", "credit_limit").join(
        card_debts, "customer_id"
    )
    owner_profiles = lookup_join(
        account_owners(accounts),
        credit_profiles,
        "customer_id",
        "left",
        spread_by="account_id",
    )
    labelled_df = lookup_join(
        loan_payments, owner_profiles, "account_id", "left", spread_by="payment_id"
    ).selectExpr(
        "*",
        "coalesce('customer ' || customer_id, 'account ' || account_id) AS borrower",
        f"if(status IN ('PAID', 'OVERDUE', 'PARTIAL'), ({PROBLEM_PAYMENT}) IS TRUE, NULL) AS label",
    )

    borrower_window = Window.partitionBy("borrower").orderBy("due_date")
    preceding_window = borrower_window.rowsBetween(Window.unboundedPreceding, -1)
    payment_history = (
        labelled_df.groupBy("borrower", "due_date")
        .agg(
            F.count("label").alias("settled"),
            F.count_if("label").alias("problems"),
            F.max("days_late").alias("delay"),
        )
        .select(
            "borrower",
            "due_date",
            F.sum("settled").over(preceding_window).alias("earlier_settled"),
            F.sum("problems").over(preceding_window).alias("earlier_problems"),
            F.sum("problems")
            .over(borrower_window.rowsBetween(-RECENT_DUE_DATES, -1))
            .alias("recent_problems"),
            F.max("delay").over(preceding_window).alias("worst_delay"),
        )
    )
    return lookup_join(
        labelled_df, payment_history, ["borrower", "due_date"], spread_by="payment_id"
    ).select(
        "payment_id",
        assign_split(F.expr(f"due_date < DATE '{test_from}'")),
        "label",
        build_features(FEATURES),
    )
