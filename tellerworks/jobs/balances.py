"""Batch job that maintains account balance history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerworks.functions.dates import first_of_month
from tellerworks.operators.balances import balance_history
from tellerworks.schema import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tellerworks.sources.store import Store, open_ledger

BALANCE_HISTORY = "balance_history"


def run_balance_history(
    spark: SparkSession,
    ledger_folder: str,
    output_folder: str,
    as_of: datetime,
    months: int = 12,
) -> DataFrame:
    """Overwrite and return the balance history, covering `months` months through the month of `as_of`."""
    first_day = first_of_month(as_of, 1 - months)
    last_day = first_of_month(as_of, 1) - timedelta(days=1)
    ledger = open_ledger(
        spark, ledger_folder, needed=(CUSTOMERS, ACCOUNTS, TRANSACTIONS)
    )
    store = Store(spark, output_folder)
    with store.commit():
        return store.replace(
            BALANCE_HISTORY,
            balance_history(ledger, first_day, last_day),
            F.col("month"),
        )
