"""Fraud and risk queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerworks.jobs.flags import store_flags
from tellerworks.jobs.ledger import attach_ledger
from tellerworks.jobs.load import run_load
from tellerworks.jobs.market import run_market
from tellerworks.jobs.refresh import run_refresh
from tellerworks.jobs.risk import (
    SCORES,
    open_analysis,
    run_rescore,
    run_risk,
    store_profiles,
)
from tellerworks.operators import audit, flags, fraud, networks, tuning
from tellerworks.queries.context import AS_OF, create_analysis, create_store
from tellerworks.schema import INBOX
from tellerworks.session import new_scratch_path
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables, table_path


def _run_rule(
    spark: SparkSession, data_dir: str, rule: fraud.Rule, *extra_columns: str
) -> DataFrame:
    ledger = Tables.in_folder(spark, data_dir)
    flags_df = fraud.apply_rules(ledger.transactions, ledger.accounts, [rule])
    return flags_df.select(
        "transaction_id",
        "account_id",
        "customer_id",
        "flag_type",
        "severity",
        "description",
        *extra_columns,
    )


def fraud_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag debits that exceed three times the account's average debit."""
    return _run_rule(spark, data_dir, fraud.LargeDebit())


def fraud_large_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag debits that exceed three times the account's average transaction amount, including credits."""
    return _run_rule(spark, data_dir, fraud.LargeDebit(with_credits=True))


def fraud_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions within ten minutes of at least two other completed transactions on the same account."""
    return _run_rule(spark, data_dir, fraud.RapidBurst())


def fraud_foreign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each account's first completed transactions in each foreign country."""
    return _run_rule(spark, data_dir, fraud.NewCountry())


def fraud_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which an account's debits exceed 1.5 times its credits."""
    return _run_rule(spark, data_dir, fraud.AccountDrain(), "flag_month")


def fraud_dormant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions that follow more than 60 days of account inactivity."""
    return _run_rule(spark, data_dir, fraud.DormantWakeup())


def fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five fraud rules and return the stored flag table."""
    return store_flags(
        create_store(spark, data_dir), Tables.in_folder(spark, data_dir), AS_OF
    ).drop("run_number")


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag counts and risk level for each customer."""
    return create_analysis(spark, data_dir).fraud_summary


def fraud_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall, using analyst reviews as labels."""
    analysis = create_analysis(spark, data_dir)
    return flags.rule_precision(
        analysis.flags, analysis.ledger.transactions, analysis.ledger.fraud_reviews
    )


def fraud_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    grid: tuning.ThresholdGrid = tuning.ThresholdGrid(),
) -> DataFrame:
    """Compute each rule's flag count, precision and recall over a grid of thresholds."""
    ledger = Tables.in_folder(spark, data_dir)
    return tuning.threshold_sweep(
        ledger.transactions, ledger.accounts, ledger.fraud_reviews, grid
    )


def transfer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the account transfer graph."""
    return networks.transfer_rings(
        audit.transfers(Tables.in_folder(spark, data_dir).transactions)
    )


def fraud_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance, in transfer hops, from the nearest account with confirmed fraud."""
    ledger = Tables.in_folder(spark, data_dir)
    confirmed_fraud_df = flags.confirmed_fraud(
        ledger.transactions, ledger.fraud_reviews
    )
    return networks.exposure_hops(
        audit.transfers(ledger.transactions), confirmed_fraud_df
    )


def risk_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main risk job and return each customer's credit score, fraud risk and loan decision."""
    return run_risk(spark, data_dir, new_scratch_path(spark, "risk"), AS_OF)


def risk_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post trades and load the inbox, then compare each customer's decision with stale flags and after rescoring."""
    root = new_scratch_path(spark, "rescore")
    run_risk(spark, data_dir, root, AS_OF)
    attach_ledger(Store(spark, root), data_dir)
    run_market(spark, data_dir, root, AS_OF)
    run_load(spark, table_path(data_dir, INBOX), root, AS_OF)

    analysis = open_analysis(spark, root, AS_OF)
    rescored_df = run_rescore(spark, root, AS_OF)
    # Rescoring does not modify the ledger, so the scores it stored can be reused with the stale flags.
    analysis.scores = Store(spark, root).read(SCORES)
    stale_df = analysis.decisions.selectExpr(
        "customer_id", "fraud_flags AS stale_flags", "loan_decision AS stale_decision"
    )
    counts_by_account = analysis.ledger.transactions.groupBy("account_id").count()
    counts_by_customer = (
        counts_by_account.join(analysis.ledger.accounts, "account_id")
        .groupBy("customer_id")
        .agg(F.sum("count").alias("n"))
    )
    return (
        rescored_df.join(stale_df, "customer_id")
        .join(counts_by_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.zeroifnull("n").alias("transactions"),
            *stale_df.columns[1:],
            *("credit_score", "fraud_flags", "fraud_risk_level", "loan_decision"),
        )
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each customer's credit score, fraud risk, loan decision, segment, net worth and arrears."""
    return store_profiles(
        create_store(spark, data_dir), create_analysis(spark, data_dir)
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's loan decision before and after running the load, market and risk jobs."""
    return run_refresh(spark, data_dir, new_scratch_path(spark, "refresh"), AS_OF)
