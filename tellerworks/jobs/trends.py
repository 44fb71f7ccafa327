"""Incrementally refresh the stored monthly trends without a full ledger scan.

Ledger rows are append-only with increasing ids. The job commits the highest processed ids as a watermark
with the table, and the next run merges only the cash flows above that watermark into the stored aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.jobs.ledger import get_last_id, get_last_rebuild_version, upsert
from tellerworks.operators.cash_flow import (
    account_months,
    customer_months,
    monthly_trends,
    flow_rollup_totals,
)
from tellerworks.plans.frames import with_null_safe_key
from tellerworks.plans.reuse import map_concurrently, materialize
from tellerworks.schema import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables

TRENDS = "monthly_trends"
TREND_KEY = ("customer_id", "month")

_INPUT_TABLES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)
_WATERMARK_KEY = "ledger covered by the monthly trends"


def _get_incremental_flows(
    ledger: Tables, watermark: dict[str, int], new_watermark: dict[str, int]
) -> DataFrame:
    is_new = F.col(TRANSACTIONS.key) > watermark[TRANSACTIONS.key]
    flows_df = customer_months(
        account_months(ledger.transactions.where(is_new)), ledger.accounts
    )
    parent_keys = (ACCOUNTS.key, CUSTOMERS.key)
    if any(new_watermark[key] != watermark[key] for key in parent_keys):
        # Handle late-arriving dimensions: older rows may already reference the id of a new account or customer.
        has_new_id = " OR ".join(
            f"{key} BETWEEN {watermark[key] + 1} AND {new_watermark[key]}"
            for key in parent_keys
        )
        flows_df = flows_df.unionByName(
            customer_months(
                account_months(ledger.transactions.where(~is_new)),
                ledger.accounts.where(has_new_id),
            )
        )
    return flows_df


def _compute_trend_changes(
    existing_df: DataFrame, new_flows_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return the trend rows inserted or updated by the new flows. A backdated flow also updates the next month."""
    affected_df = existing_df.join(new_flows_df, "customer_id", "left_semi")
    monthly_df = (
        affected_df.select(new_flows_df.columns)
        .unionByName(new_flows_df)
        .groupBy(*TREND_KEY)
        .agg(*flow_rollup_totals())
    )
    previous_df = with_null_safe_key(affected_df, TREND_KEY).select(
        "_key", F.struct(*existing_df.columns).alias("earlier")
    )
    return (
        with_null_safe_key(monthly_trends(monthly_df, customers_df), TREND_KEY)
        .join(previous_df, "_key", "left")
        .where(~F.struct(*existing_df.columns).eqNullSafe(F.col("earlier")))
        .selectExpr(
            *existing_df.columns, "if(earlier IS NULL, 'INSERTED', 'UPDATED') AS action"
        )
    )


def refresh_trends(store: Store) -> DataFrame:
    """Refresh the stored trends. Returns every trend row with the `action` this run applied to it."""
    ledger = store.tables()
    last_ids = dict(
        map_concurrently(
            store.spark,
            lambda table: (table.key, get_last_id(store, table)),
            _INPUT_TABLES,
        )
    )
    new_watermark = {
        **last_ids,
        "rebuild": max(
            get_last_rebuild_version(store, table) for table in _INPUT_TABLES
        ),
    }
    watermark = store.mark(_WATERMARK_KEY)
    with store.commit():
        store.set_mark(_WATERMARK_KEY, new_watermark)
        if watermark is None or watermark["rebuild"] != new_watermark["rebuild"]:
            monthly_df = customer_months(
                account_months(ledger.transactions), ledger.accounts
            )
            rebuilt_df = store.replace(
                TRENDS, monthly_trends(monthly_df, ledger.customers), F.col("month")
            )
            return rebuilt_df.withColumn("action", F.lit("INSERTED"))
        new_flows_df = materialize(
            _get_incremental_flows(ledger, watermark, new_watermark)
        )
        changes_df = materialize(
            _compute_trend_changes(store.read(TRENDS), new_flows_df, ledger.customers)
        )
        upsert(store, TRENDS, changes_df.drop("action"), TREND_KEY, "month")
    actions_df = with_null_safe_key(changes_df, TREND_KEY).select("_key", "action")
    current_df = with_null_safe_key(store.read(TRENDS), TREND_KEY).join(
        actions_df, "_key", "left"
    )
    return current_df.drop("_key").fillna({"action": "UNCHANGED"})
