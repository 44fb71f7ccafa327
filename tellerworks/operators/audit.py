"""Audit checks on postings: double-entry reconciliation, duplicate detection and statement balances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.labels import first_match
from tellerworks.functions.money import TOTAL_TYPE, total
from tellerworks.operators.cash_flow import COMPLETED
from tellerworks.plans.frames import union_all, with_null_safe_key
from tellerworks.plans.joins import lookup_join, bloom_filter
from tellerworks.plans.ordering import running_totals
from tellerworks.plans.reuse import materialize


def _aggregate_by_reference(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    is_debit = F.expr("txn_type = 'DEBIT'")
    is_credit = F.expr("txn_type = 'CREDIT'")
    finding = first_match(
        (F.expr("debit_legs + credit_legs = 1"), "SINGLE"),
        (F.expr("debit_legs != 1 OR credit_legs != 1"), "IRREGULAR"),
        (F.expr("debit_total = credit_total"), "BALANCED"),
        otherwise="UNEQUAL",
    )
    return (
        transactions.where(f"{COMPLETED} AND reference_id IS NOT NULL")
        .groupBy("reference_id")
        .agg(
            F.count_if(is_debit).alias("debit_legs"),
            F.count_if(is_credit).alias("credit_legs"),
            total("amount", is_debit).alias("debit_total"),
            total("amount", is_credit).alias("credit_total"),
            *extra_aggs,
        )
        .withColumn("finding", finding)
    )


def reconcile_references(transactions: DataFrame) -> DataFrame:
    """Check whether each reference's completed postings are one debit and one credit of the same amount."""
    return _aggregate_by_reference(transactions)


def transfers(transactions: DataFrame) -> DataFrame:
    """Return the `payer`, `payee` and `amount` of each balanced reference between two different accounts."""
    references = _aggregate_by_reference(
        transactions,
        F.expr("max(account_id) FILTER (WHERE txn_type = 'DEBIT') AS payer"),
        F.expr("max(account_id) FILTER (WHERE txn_type = 'CREDIT') AS payee"),
    )
    balanced_transfers = references.where("finding = 'BALANCED' AND payer != payee")
    return balanced_transfers.selectExpr("payer", "payee", "debit_total AS amount")


def duplicate_postings(transactions: DataFrame) -> DataFrame:
    """Find transactions that duplicate one with a lower id, ignoring `market_notes`.

    Only a hash of each row is shuffled to find candidates. The few candidates are then compared in full,
    so a hash collision cannot produce a false duplicate.
    """
    compare_columns = [
        name
        for name in transactions.columns
        if name not in ("transaction_id", "market_notes")
    ]
    hashed = transactions.withColumn("fingerprint", F.xxhash64(*compare_columns))
    duplicate_hashes = (
        hashed.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    )
    candidates = materialize(bloom_filter(hashed, duplicate_hashes, "fingerprint"))
    keyed = with_null_safe_key(candidates, compare_columns)
    groups = keyed.groupBy("_key").agg(
        F.min("transaction_id").alias("original_id"), F.count("*").alias("copies")
    )
    return (
        lookup_join(keyed, groups, "_key", spread_by="transaction_id")
        .where("transaction_id != original_id")
        .select("transaction_id", "original_id", "copies", "account_id", "amount")
    )


def account_statements(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build numbered statement lines whose running balance ends at the account's stored balance.

    The stored balance is a snapshot, so earlier balances are derived backwards from it. It is unioned with
    the lines as a header row to avoid a join.
    """
    lines = transactions.where(f"{COMPLETED} AND txn_date IS NOT NULL").selectExpr(
        "transaction_id",
        "account_id",
        "txn_date",
        "if(txn_type = 'CREDIT', amount, -amount) AS signed_amount",
    )
    headers = accounts.select("account_id", "balance")
    measures = {
        "line_number": F.expr("int(transaction_id IS NOT NULL)"),
        "moved": F.zeroifnull("signed_amount"),
        "headers": F.expr("int(transaction_id IS NULL)"),
        "balances": F.expr("int(balance IS NOT NULL)"),
        "closing": F.zeroifnull("balance"),
    }
    cumulative = running_totals(
        union_all([lines, headers]),
        "account_id",
        ["txn_date", "transaction_id"],
        measures,
    )
    return cumulative.where(
        "transaction_id IS NOT NULL AND headers_total > 0"
    ).selectExpr(
        "transaction_id",
        "account_id",
        "line_number",
        "txn_date",
        "signed_amount",
        f"CAST(if(balances_total > 0, closing_total - (moved_total - moved), NULL) AS {TOTAL_TYPE}) AS balance_after",
    )
