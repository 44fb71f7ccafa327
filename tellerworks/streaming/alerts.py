"""Streaming fraud alerts. Results converge to those of the batch rules regardless of arrival order."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerworks.functions.dates import epoch_day, interval, format_month, time_bucket
from tellerworks.functions.labels import first_match, isin_integers
from tellerworks.jobs.ledger import ledger_month
from tellerworks.operators import fraud
from tellerworks.operators.cash_flow import COMPLETED, account_months, account_owners
from tellerworks.operators.timelines import History
from tellerworks.plans.joins import lookup_join
from tellerworks.plans.reuse import materialize
from tellerworks.sources.store import Store
from tellerworks.streaming import runner
from tellerworks.streaming.landmarks import ACCOUNT_BUCKETS, track_landmark_changes

VELOCITY_ALERTS = "velocity_alerts"
VELOCITY_HISTORY = "velocity_history"
ALERT_EVENTS = "history_alert_events"
MONTH_VERSIONS = "account_month_versions"

_BURST_RULE = fraud.RapidBurst()
# A new row can trigger alerts on rows up to `reach` away, and evaluating those needs another `reach` of context.
_CONTEXT_WINDOW = 2 * _BURST_RULE.reach
_BURST_COLUMNS = fraud.required_columns([_BURST_RULE])
_HISTORY_RULES = (fraud.NewCountry(), fraud.DormantWakeup())
_VELOCITY_ALERT_COLUMNS = ["transaction_id", "account_id", "customer_id", "txn_date"]
_MONTH_KEY = ["account_id", "month"]
_ALERT_KEY = ["transaction_id", "flag_type"]
_ALERT_DETAIL_COLUMNS = ["account_id", "customer_id", "severity", "description"]


def _context_window_bounds() -> list[Column]:
    return [
        F.col("txn_date") - interval(_CONTEXT_WINDOW),
        F.col("txn_date") + interval(_CONTEXT_WINDOW),
    ]


def _collect_context_days() -> Column:
    """Return an aggregate that collects the epoch day and month of each day overlapping a row's context window."""
    days = F.array_union(
        *(F.collect_set(F.to_date(bound)) for bound in _context_window_bounds())
    )
    return F.transform(days, lambda day: F.struct(epoch_day(day), format_month(day)))


def _read_history_in_window(
    store: Store,
    history_folders: Mapping[str, str | None],
    new_rows: DataFrame,
    month_by_day: Mapping[int, str],
) -> tuple[DataFrame, DataFrame]:
    """Return the rows in `history_folders` that are close in time to `new_rows`, and their existing alerts."""
    months = set(month_by_day.values())
    day_filter = isin_integers("day", month_by_day)
    bucket = time_bucket(F.col("txn_date"), 2 * _CONTEXT_WINDOW)
    window_bounds = new_rows.withColumn(
        "txn_date", F.explode(F.array(*_context_window_bounds()))
    )
    bucket_keys = window_bounds.select("account_id", bucket.alias("cell")).distinct()

    history = store.read_paths(
        VELOCITY_HISTORY,
        [folder for folder, month in history_folders.items() if month in months],
    )
    candidates = history.where(day_filter).withColumn("cell", bucket)
    matched = lookup_join(
        candidates,
        bucket_keys,
        bucket_keys.columns,
        "left_semi",
        spread_by="transaction_id",
    )
    context_rows = materialize(matched.select(_BURST_COLUMNS))
    existing_alerts = store.read(VELOCITY_ALERTS).where(day_filter)
    return context_rows, existing_alerts.join(
        context_rows, ["transaction_id", "account_id", "txn_date"], "left_semi"
    )


def _raise_velocity_alerts(store: Store, accounts: DataFrame, batch: DataFrame) -> None:
    txn_date = F.col("txn_date")
    days_observation = Observation()
    history_folders = (
        store.folders(VELOCITY_HISTORY) if VELOCITY_HISTORY in store else {}
    )
    dated_rows = batch.where(txn_date.isNotNull()).select(_BURST_COLUMNS)
    # Parquet can skip row groups on a numeric column, but not on a TIMESTAMP_NTZ column.
    with_day = dated_rows.withColumn("day", epoch_day(txn_date)).observe(
        days_observation, _collect_context_days().alias("days")
    )
    new_rows = store.append(VELOCITY_HISTORY, with_day, ledger_month())

    # The batch's own rows are always in the context window, so only previously stored rows need to be searched.
    candidates = new_rows.where("account_id IS NOT NULL").drop("day")
    existing_alerts = None
    if history_folders and not new_rows.isLocal():
        context_rows, existing_alerts = _read_history_in_window(
            store, history_folders, new_rows, dict(days_observation.get["days"])
        )
        candidates = candidates.unionByName(context_rows)

    skewed_accounts = History(candidates).busy_accounts
    hits = fraud.find_hits(candidates, [_BURST_RULE], busy=skewed_accounts)
    if existing_alerts is not None:
        hits = hits.join(existing_alerts, "transaction_id", "left_anti")
    alerts = lookup_join(
        hits,
        account_owners(accounts),
        "account_id",
        spread_by="transaction_id",
        drawn_from=new_rows,
        busy=skewed_accounts,
    )
    store.append(
        VELOCITY_ALERTS,
        alerts.select(*_VELOCITY_ALERT_COLUMNS, epoch_day(txn_date).alias("day")),
    )


def read_velocity_alerts(store: Store) -> DataFrame:
    """Return the velocity alerts raised so far."""
    return store.read(VELOCITY_ALERTS).select(*_VELOCITY_ALERT_COLUMNS)


def start_velocity_alerts(
    transactions: DataFrame, accounts: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each transaction that is part of a rapid burst to the `velocity_alerts` table exactly once.

    A new row can complete a burst but never invalidate one. Each batch therefore evaluates the rule only on
    stored rows close in time to its own, reads only the days that contain them, and appends the new hits.
    """
    return runner.start(
        transactions,
        store,
        VELOCITY_ALERTS,
        lambda batch: _raise_velocity_alerts(store, accounts, batch),
        every,
    )


def _get_active_alerts(events: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("event", *_ALERT_DETAIL_COLUMNS), "store_version").alias(
        "latest"
    )
    return (
        events.groupBy(_ALERT_KEY)
        .agg(latest)
        .select(*_ALERT_KEY, "latest.*")
        .where("event != 'WITHDRAWN'")
    )


def standing_history_alerts(store: Store) -> DataFrame:
    """Return the latest version of each new-country and dormancy alert that has not been withdrawn."""
    active_alerts = _get_active_alerts(store.read(ALERT_EVENTS))
    return active_alerts.select(
        "transaction_id",
        "account_id",
        "customer_id",
        "flag_type",
        "severity",
        "description",
    )


def _update_history_alerts(
    store: Store, accounts: DataFrame, changes: DataFrame
) -> None:
    landmarks = materialize(changes)
    join_keys = [*_ALERT_KEY, "account_id"]
    alert = F.struct("severity", "description")
    previous_alerts, current_alerts = (
        fraud.find_hits(landmarks.where(flag_column), _HISTORY_RULES).select(
            *join_keys, alert.alias(alias)
        )
        for alias, flag_column in (("held", "was"), ("due", "is_now"))
    )
    differences = current_alerts.join(previous_alerts, join_keys, "full").where(
        "due IS DISTINCT FROM held"
    )
    event_type = first_match(
        (F.isnull("held"), "RAISED"),
        (F.isnull("due"), "WITHDRAWN"),
        otherwise="CORRECTED",
    )
    events = differences.join(account_owners(accounts), "account_id").select(
        F.lit(store.version + 1).alias("store_version"),
        event_type.alias("event"),
        *join_keys,
        "customer_id",
        F.inline(F.array(F.coalesce("due", "held"))),
    )
    store.append(ALERT_EVENTS, events)


def start_history_alerts(
    transactions: DataFrame,
    accounts: DataFrame,
    store: Store,
    every: str | None = None,
    buckets: int = ACCOUNT_BUCKETS,
) -> StreamingQuery:
    """Raise, correct and withdraw new-country and dormancy alerts, as events in `history_alert_events`.

    Both rules are evaluated on the affected accounts' landmarks before and after each batch, and the differences are
    appended. No earlier transaction or event is read. State is keyed by account hash bucket, so `buckets` must not
    change once the stream has run. Use more buckets for small batches over a very large number of accounts.
    """
    changes = track_landmark_changes(transactions, *_HISTORY_RULES, buckets)
    return runner.start(
        changes,
        store,
        ALERT_EVENTS,
        partial(_update_history_alerts, store, accounts),
        every,
    )


def _get_latest_totals(versions: DataFrame) -> DataFrame:
    """Return the latest totals per account and month. `txn_count` only increases, so the highest is the latest."""
    totals = F.struct(*(name for name in versions.columns if name not in _MONTH_KEY))
    latest = versions.groupBy(_MONTH_KEY).agg(
        F.max_by(totals, "txn_count").alias("figures")
    )
    return latest.select(*_MONTH_KEY, "figures.*")


def monthly_totals(store: Store) -> DataFrame:
    """Return each account's current totals by month."""
    return _get_latest_totals(store.read(MONTH_VERSIONS))


def start_account_drain(
    transactions: DataFrame, accounts: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep each account's `monthly_totals` current, flagging the months in which it was drained.

    Spark's state store holds the totals and emits only those that a batch changed. They are appended as new
    versions, and superseded versions are dropped during compaction.
    """
    totals = (
        account_months(transactions.where(COMPLETED))
        .join(account_owners(accounts), "account_id")
        .select(
            "account_id",
            "month",
            "customer_id",
            "txn_count",
            F.col("income").alias("credits"),
            F.col("expenses").alias("debits"),
            fraud.AccountDrain().is_drained().alias("is_drain"),
        )
    )

    def upsert(updated_totals: DataFrame) -> None:
        store.append(MONTH_VERSIONS, updated_totals, F.col("month"))

    return runner.start(
        totals,
        store,
        MONTH_VERSIONS,
        upsert,
        every,
        output_mode="update",
        reduce=_get_latest_totals,
    )
