"""Maintain the fraud flag table. It is partitioned by rule, so each rule's flags can be overwritten independently."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.operators import flags, fraud
from tellerworks.operators.constraints import stored_violations
from tellerworks.plans.ordering import number_rows
from tellerworks.plans.reuse import checkpoint
from tellerworks.plans.sizes import tasks_needed
from tellerworks.schema import FRAUD_FLAGS
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables

FLAGS = FRAUD_FLAGS.name

_RUN_COUNTER_KEY = "runs of the fraud rules"
# Most transactions are not flagged, so writing flags needs fewer tasks than scanning the ledger.
_LEDGER_TASKS_PER_WRITER = 4


def _next_run_number(store: Store) -> int:
    run_number = (store.mark(_RUN_COUNTER_KEY) or 0) + 1
    store.set_mark(_RUN_COUNTER_KEY, run_number)
    return run_number


def _assign_flag_ids(store: Store, df: DataFrame) -> DataFrame:
    max_id = store.read(FLAGS).agg(F.max("flag_id")).first()[0] or 0
    return number_rows(df, flags.FLAG_KEY, "flag_id", start=max_id + 1).rows


def _estimate_writer_count(ledger: Tables) -> int:
    return tasks_needed(ledger.transactions) // _LEDGER_TASKS_PER_WRITER + 1


def _write_flags(
    store: Store,
    df: DataFrame,
    num_writers: int,
    flag_types: Sequence[str] | None = None,
) -> DataFrame:
    """Repartition flags evenly and write them.

    Flags compress so well that Spark would otherwise send millions of rows for one rule to a single task.
    """
    repartitioned = df.repartition(num_writers, *flags.FLAG_KEY)
    return store.replace(
        FLAGS, repartitioned, F.col("flag_type"), flag_types, rebalance=False
    )


def store_flags(
    store: Store,
    ledger: Tables,
    as_of: datetime,
    rules: Sequence[fraud.Rule] = fraud.RULES,
) -> DataFrame:
    """Run the rules, overwrite all existing flags with their hits, and return the stored table."""
    hits = fraud.apply_rules(ledger.transactions, ledger.accounts, rules)
    with store.commit():
        return _write_flags(
            store,
            flags.create_flags(hits, as_of, _next_run_number(store)),
            _estimate_writer_count(ledger),
        )


def replace_rule_flags(
    store: Store, ledger: Tables, as_of: datetime, rule: fraud.Rule
) -> DataFrame:
    """Overwrite the partition for `rule` with its hits, even if there are none, and return the stored table."""
    hits = fraud.apply_rules(ledger.transactions, ledger.accounts, [rule])
    with store.commit():
        new_flags = _assign_flag_ids(
            store, flags.create_flags(hits, as_of, _next_run_number(store))
        )
        _write_flags(store, new_flags, _estimate_writer_count(ledger), [rule.flag_type])
    return store.read(FLAGS)


def record_verdicts(store: Store, reviews: DataFrame) -> DataFrame:
    """Update the stored flags with analyst verdicts and return the stored table."""
    reviewed = flags.apply_verdicts(store.read(FLAGS), reviews)
    with store.commit():
        return _write_flags(store, reviewed, tasks_needed(reviewed))


def merge_flags(store: Store, ledger: Tables, as_of: datetime) -> DataFrame:
    """Rerun the rules, preserving reviews, and return every existing and new flag with its `action`.

    Flags that still match keep their ID, timestamp and verdict; those that no longer match are deleted.
    """
    if FLAGS not in store:
        return store_flags(store, ledger, as_of).withColumn("action", F.lit(flags.NEW))
    hits = fraud.apply_rules(ledger.transactions, ledger.accounts)
    action = F.col("action")
    with store.commit():
        merged = checkpoint(
            flags.reconcile_flags(
                store.read(FLAGS), hits, as_of, _next_run_number(store)
            )
        )
        new_flags = _assign_flag_ids(store, merged.where(action == flags.NEW))
        _write_flags(
            store,
            merged.where(action == flags.KEPT).unionByName(new_flags).drop("action"),
            _estimate_writer_count(ledger),
        )
    return merged.where(action != flags.NEW).unionByName(new_flags)


def check_flags(
    store: Store, ledger: Tables, id_columns: Sequence[str] = ("flag_id",)
) -> DataFrame:
    """Return all not-null, allowed-value and foreign key violations in the stored flags, with `id_columns` first."""
    typed_columns = {
        field.name: F.col(field.name).cast(field.type) for field in FRAUD_FLAGS.fields
    }
    return stored_violations(
        store.read(FLAGS).withColumns(typed_columns), FRAUD_FLAGS, ledger, id_columns
    )
