"""Grid search over fraud rule thresholds, evaluated against analyst verdicts."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerworks.operators import fraud
from tellerworks.operators.cash_flow import COMPLETED, COMPLETED_DEBIT, account_months
from tellerworks.operators.flags import latest_verdicts
from tellerworks.operators.timelines import History
from tellerworks.plans.frames import literal_rows, union_all
from tellerworks.plans.joins import lookup_join
from tellerworks.plans.reuse import materialize

_COUNT_COLUMNS = ("flags", "reviewed", "confirmed")
_TRIAL_SCHEMA = "trial int, flag_type string, threshold decimal(6,2), min_others int"
_TRIALS_PER_BITMASK = 31


class Trial(NamedTuple):
    """A fraud rule configured with one combination of threshold values."""

    rule: fraud.Rule
    threshold: float | None = None
    min_others: int | None = None


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate threshold values for each rule. Every combination of the two burst parameters is evaluated."""

    large_multiples: Sequence[float] = (1.5, 2, 3, 4, 5, 7, 10)
    drain_ratios: Sequence[float] = (1, 1.25, 1.5, 2, 3, 5)
    dormant_days: Sequence[float] = (15, 30, 60, 90, 120, 180)
    burst_seconds: Sequence[float] = (60, 120, 300, 600, 1800, 3600)
    burst_others: Sequence[int] = (1, 2, 3, 5)

    def trials(self) -> list[Trial]:
        """Return all trials, ordered to maximize reuse of timeline features."""
        return [
            *(
                Trial(fraud.LargeDebit(multiple), multiple)
                for multiple in self.large_multiples
            ),
            *(Trial(fraud.AccountDrain(ratio), ratio) for ratio in self.drain_ratios),
            *(
                Trial(fraud.DormantWakeup(timedelta(days=days)), days)
                for days in sorted(self.dormant_days)
            ),
            *(
                Trial(
                    fraud.RapidBurst(timedelta(seconds=seconds), min_others),
                    seconds,
                    min_others,
                )
                for seconds in self.burst_seconds
                for min_others in sorted(self.burst_others, reverse=True)
            ),
            Trial(fraud.NewCountry()),
        ]


def threshold_sweep(
    transactions: DataFrame,
    accounts: DataFrame,
    reviews: DataFrame,
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Compute each trial's flag count, reviewed and confirmed transaction counts, precision and recall.

    An account-drain flag covers that month's completed debits. The ledger is read once, and all trials share one
    evaluation of the rules. Hits are aggregated map-side, so individual hits are never shuffled.
    """
    trials = grid.trials()
    rules = [trial.rule for trial in trials]
    verdicts = latest_verdicts(reviews).selectExpr(
        "transaction_id", "1L AS reviewed", "bigint(verdict) AS confirmed"
    )
    txns = transactions.select(fraud.required_columns(fraud.RULES))
    txns = materialize(
        lookup_join(
            txns,
            verdicts,
            "transaction_id",
            "left",
            spread_by="transaction_id",
            busy={},
        )
    )
    history = History(txns)
    review_counts = (
        F.expr(f"sum({name}) FILTER (WHERE {COMPLETED_DEBIT}) AS {name}")
        for name in _COUNT_COLUMNS[1:]
    )
    history.months = materialize(account_months(txns.where(COMPLETED), *review_counts))

    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    hits = union_all(_find_trial_hits(history, rules)).withColumn("flags", F.lit(1))
    per_account = hits.groupBy("account_id", "trial").agg(*sums)
    per_trial = (
        per_account.join(accounts, "account_id", "left_semi")
        .groupBy("trial")
        .agg(*sums)
    )
    trial_metadata = [
        (
            trial_id,
            rule.flag_type,
            None if threshold is None else Decimal(str(threshold)),
            min_others,
        )
        for trial_id, (rule, threshold, min_others) in enumerate(trials)
    ]
    return (
        literal_rows(txns.sparkSession, trial_metadata, _TRIAL_SCHEMA)
        .join(F.broadcast(per_trial), "trial", "left")
        .drop("trial")
        .fillna(0, _COUNT_COLUMNS)
        .withColumn("rule_precision", F.try_divide("confirmed", "reviewed"))
        .withColumn(
            "rule_recall",
            F.try_divide("confirmed", txns.agg(F.sum("confirmed")).scalar()),
        )
    )


def _find_trial_hits(
    history: History, rules: Sequence[fraud.Rule]
) -> Iterator[DataFrame]:
    """Yield the hits of all rules, with each rule's index in the `trial` column."""
    passthrough_cols = ("account_id", *_COUNT_COLUMNS[1:])
    for trial_id, rule in enumerate(rules):
        if isinstance(rule, fraud.AggregateRule):
            yield rule.hits(history).select(
                *passthrough_cols, F.lit(trial_id).alias("trial")
            )
    timeline_rules = [
        (trial_id, rule)
        for trial_id, rule in enumerate(rules)
        if isinstance(rule, fraud.TimelineRule)
    ]
    for timeline in (
        base_timeline.where() for base_timeline in history.timelines if timeline_rules
    ):
        conditions = {
            trial_id: rule.assess(timeline)[0] for trial_id, rule in timeline_rules
        }
        yield _explode_matching_trials(timeline.rows, passthrough_cols, conditions)


def _explode_matching_trials(
    df: DataFrame, passthrough_cols: Sequence[str], conditions: Mapping[int, Column]
) -> DataFrame:
    """Explode each row into one row per `trial` whose condition it matches, keeping `passthrough_cols`.

    Results are packed into bitmasks first, as evaluating this many conditions inside a generator is several times slower.
    """
    trial_ids = list(conditions)
    ids_by_mask = {
        f"word_{i}": trial_ids[i : i + _TRIALS_PER_BITMASK]
        for i in range(0, len(trial_ids), _TRIALS_PER_BITMASK)
    }

    def pack_bits(mask: str) -> Column:
        return sum(
            F.when(conditions[trial_id], 1 << bit).otherwise(0)
            for bit, trial_id in enumerate(ids_by_mask[mask])
        ).alias(mask)

    def unpack_bits(mask: str) -> Column:
        matched_ids = F.filter(
            F.lit(ids_by_mask[mask]), lambda _, bit: F.getbit(mask, bit) == 1
        )
        return F.when(F.col(mask) != 0, matched_ids).otherwise(F.array())

    trials = F.concat(*map(unpack_bits, ids_by_mask))
    return df.select(*passthrough_cols, *map(pack_bits, ids_by_mask)).select(
        *passthrough_cols, F.explode(trials).alias("trial")
    )
