"""The five fraud rules. Each rule is an immutable object holding its thresholds and is evaluated per account.

The three rules that compare a transaction with its account's timeline share one pass over it. The other two need
only foreign transactions or monthly account totals. Skewed (busy) accounts are detected once for all rules.
On a large ledger, all five rules share one vectorized pass over the non-skewed accounts; see `account_arrays`.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from functools import partial, reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tellerworks.functions.dates import interval, format_month, whole_days
from tellerworks.functions.labels import first_match, format_message
from tellerworks.functions.money import format_dollars, percent, ratio
from tellerworks.operators import account_arrays as arrays
from tellerworks.operators.cash_flow import COMPLETED, COMPLETED_DEBIT, account_owners
from tellerworks.operators.timelines import History, Timeline
from tellerworks.plans.frames import union_all, with_column_evaluated_once
from tellerworks.plans.joins import lookup_join
from tellerworks.plans.sizes import repartition_narrow_rows, outgrows_cores
from tellerworks.schema import HOME_COUNTRY, TRANSACTIONS

_ROW = ["transaction_id", "account_id", "txn_date"]


def _decimal_literal(number: float) -> Column:
    return F.lit(Decimal(str(number)))


class Rule(ABC):
    """Base class for fraud rules. Subclass `TimelineRule` or `AggregateRule` to add one.

    `columns` lists the columns the rule requires in addition to the transaction ID, account, timestamp and status.
    """

    flag_type: ClassVar[str]
    severity: ClassVar[str]
    columns: ClassVar[tuple[str, ...]] = ()
    flags_transactions: ClassVar[bool] = True

    def flag(self, description: Column, month: Column | None = None) -> Column:
        """Build the flag struct for a hit of this rule."""
        return F.struct(
            F.lit(self.flag_type).alias("flag_type"),
            F.lit(month).cast("string").alias("flag_month"),
            F.lit(self.severity).alias("severity"),
            description.alias("description"),
        )


class TimelineRule(Rule):
    """A rule that compares each transaction with its account's other transactions."""

    @property
    @abstractmethod
    def reads(self) -> str:
        """A SQL predicate matching every row the rule needs. The timeline may also contain other rows."""

    @abstractmethod
    def assess(self, timeline: Timeline) -> tuple[Column, Column]:
        """Return the hit condition and the description for each row of the timeline."""


class AggregateRule(Rule):
    """A rule that finds hits using its own aggregation."""

    @abstractmethod
    def hits(self, history: History) -> DataFrame:
        """Return the flagged transactions or months, with `transaction_id`, `account_id`, `txn_date` and `flag`."""


@dataclass(frozen=True)
class LargeDebit(TimelineRule):
    """Flags a completed debit above `multiple` times the account's mean completed debit.

    The mean includes the debit itself. With `with_credits`, it covers all completed transactions instead.
    """

    flag_type = "LARGE_TRANSACTION"
    severity = "HIGH"
    columns = ("amount", "txn_type")

    multiple: float = 3
    with_credits: bool = False

    @property
    def reads(self) -> str:
        return COMPLETED if self.with_credits else COMPLETED_DEBIT

    def assess(self, timeline: Timeline) -> tuple[Column, Column]:
        amount = F.col("amount")
        in_baseline = F.expr(self.reads)
        total_amount, txn_count = timeline.totals(
            F.sum(F.when(in_baseline, amount)), F.count(F.when(in_baseline, 1))
        )
        is_large = F.expr(COMPLETED_DEBIT) & (
            amount * txn_count > total_amount * _decimal_literal(self.multiple)
        )
        return is_large, self.describe(amount, ratio(total_amount, txn_count, 2))

    def describe(self, amount: Column, mean: Column) -> Column:
        """Build the flag description from the transaction `amount` and the account `mean`."""
        template = (
            "Transaction of {amount} is more than {multiple}x the account average of {mean}"
            if self.with_credits
            else "Debit of {amount} exceeds {multiple}x account avg ({mean})"
        )
        return format_message(
            template,
            amount=format_dollars(amount),
            multiple=self.multiple,
            mean=format_dollars(mean),
        )


@dataclass(frozen=True)
class RapidBurst(TimelineRule):
    """Flags a dated transaction of any status with at least `others` other completed ones within `reach`, inclusive."""

    flag_type = "VELOCITY_FRAUD"
    severity = "CRITICAL"
    reads = "txn_date IS NOT NULL"

    reach: timedelta = timedelta(minutes=10)
    others: int = 2

    def assess(self, timeline: Timeline) -> tuple[Column, Column]:
        return timeline.has_nearby(self.others, self.reach), self.describe()

    def describe(self) -> Column:
        """Build the flag description, which is the same for every hit."""
        return F.lit(
            f"Multiple rapid transactions detected within {self.reach / timedelta(minutes=1):g} minutes"
        )


@dataclass(frozen=True)
class DormantWakeup(TimelineRule):
    """Flags the first completed transaction after a period of inactivity longer than `quiet`, including ties."""

    flag_type = "DORMANT_ACCOUNT_ACTIVITY"
    severity = "MEDIUM"
    reads = f"{COMPLETED} AND txn_date IS NOT NULL"

    quiet: timedelta = timedelta(days=60)

    def assess(self, timeline: Timeline) -> tuple[Column, Column]:
        inactivity_gap = timeline.silence(self.quiet)
        return inactivity_gap.isNotNull(), self.describe(inactivity_gap)

    def describe(self, silence: Column) -> Column:
        """Build the flag description, rounding the inactivity interval `silence` to the nearest day."""
        days = whole_days(silence + interval(timedelta(hours=12)))
        return format_message("Transaction after {days} days of inactivity", days=days)


@dataclass(frozen=True)
class NewCountry(AggregateRule):
    """Flags an account's first completed transaction in each foreign country, including ties.

    One with a null timestamp cannot be ordered after another, so it is always flagged.
    """

    flag_type = "FOREIGN_TRANSACTION"
    severity = "MEDIUM"
    columns = ("merchant_country",)

    home: str = HOME_COUNTRY

    def is_abroad(self) -> Column:
        """Return whether a transaction is completed and its country differs from `home` (exact comparison)."""
        return F.expr(COMPLETED) & (F.col("merchant_country") != self.home)

    def hits(self, history: History) -> DataFrame:
        def get_first_per_country(foreign_timeline: Timeline) -> DataFrame:
            [first_seen] = foreign_timeline.totals(
                F.min("txn_date"), per=["merchant_country"]
            )
            is_first = F.isnull("txn_date") | (F.col("txn_date") == first_seen)
            return foreign_timeline.rows.where(is_first).select(
                history.transactions.columns
            )

        first_txns = union_all(
            get_first_per_country(timeline.where(self.is_abroad()))
            for timeline in history.timelines
        )
        return first_txns.withColumn("flag", self.flag(self.describe()))

    def describe(self) -> Column:
        """Build the flag description from the `merchant_country` column."""
        return format_message(
            "Transaction from unusual country: {country}",
            country=F.col("merchant_country"),
        )


@dataclass(frozen=True)
class AccountDrain(AggregateRule):
    """Flags a month in which an account has positive income and expenses above `ratio` times that income.

    These hits identify a month instead of a transaction.
    """

    flag_type = "SPENDING_EXCEEDS_INCOME"
    severity = "HIGH"
    columns = ("amount", "txn_type")
    flags_transactions = False

    ratio: float = 1.5

    def is_drained(self) -> Column:
        """Return whether a row of `account_months` triggers the rule."""
        return F.expr("income > 0") & (
            F.col("expenses") > F.col("income") * _decimal_literal(self.ratio)
        )

    def describe(
        self, month: Column, income: Column, expenses: Column, excess: Column
    ) -> Column:
        """Build the flag description for a month whose expenses exceed its income by `excess` percent."""
        return format_message(
            "Month {month}: Debits ({debits}) exceeded credits ({credits}) by {excess}%",
            month=month,
            debits=format_dollars(expenses),
            credits=format_dollars(income),
            excess=excess,
        )

    def hits(self, history: History) -> DataFrame:
        month = F.col("month")
        income = F.col("income")
        expenses = F.col("expenses")
        description = self.describe(
            month, income, expenses, percent(expenses - income, income, 1)
        )
        return history.months.where(self.is_drained()).select(
            "*",
            F.expr("bigint(NULL) AS transaction_id"),
            F.expr("CAST(NULL AS timestamp_ntz) AS txn_date"),
            self.flag(description, month).alias("flag"),
        )


RULES = (LargeDebit(), RapidBurst(), NewCountry(), AccountDrain(), DormantWakeup())


def required_columns(rules: Sequence[Rule]) -> list[str]:
    """Return the transaction columns required by `rules`."""
    return list(
        dict.fromkeys(
            [*_ROW, "status", *(column for rule in rules for column in rule.columns)]
        )
    )


def _find_timeline_hits(
    history: History, rules: Sequence[TimelineRule]
) -> Iterator[DataFrame]:
    for full_timeline in history.timelines:
        timeline = full_timeline.where(" OR ".join(f"({rule.reads})" for rule in rules))
        assessments = [(rule, *rule.assess(timeline)) for rule in rules]
        flags = F.array(
            *(
                F.when(is_hit, rule.flag(description))
                for rule, is_hit, description in assessments
            )
        )
        flagged = timeline.rows.where(
            reduce(or_, (is_hit for _, is_hit, _ in assessments))
        )
        yield flagged.select(*_ROW, F.explode(flags).alias("flag")).where(
            "flag IS NOT NULL"
        )


def _evaluate_rules(history: History, rules: Sequence[Rule]) -> DataFrame:
    hit_dfs = [
        rule.hits(history).select(*_ROW, "flag")
        for rule in rules
        if isinstance(rule, AggregateRule)
    ]
    if timeline_rules := [rule for rule in rules if isinstance(rule, TimelineRule)]:
        hit_dfs.extend(_find_timeline_hits(history, timeline_rules))
    return union_all(hit_dfs).select(*_ROW, "flag.*")


def _vectorize_rule(
    rule: Rule,
) -> tuple[Callable[[arrays.TransactionArrays], arrays.HitArrays], Column]:
    """Return the vectorized detector for a built-in rule and the flag expression for its hits."""
    amount, first_metric, second_metric = (
        F.expr(f"{cents_col} * 0.01") for cents_col in ("cents", "figure_0", "figure_1")
    )
    match rule:
        case LargeDebit(multiple, with_credits):
            detector = partial(
                arrays.large_debits,
                multiple=Fraction(str(multiple)),
                with_credits=with_credits,
            )
            return detector, rule.flag(rule.describe(amount, first_metric))
        case RapidBurst(time_window, min_neighbors):
            return partial(
                arrays.bursts, others=min_neighbors, reach=time_window
            ), rule.flag(rule.describe())
        case DormantWakeup(inactivity_threshold):
            inactivity_gap = F.col("figure_0") * interval(timedelta(microseconds=1))
            return partial(arrays.wakeups, quiet=inactivity_threshold), rule.flag(
                rule.describe(inactivity_gap)
            )
        case NewCountry(home_country):
            return partial(arrays.first_visits, home=home_country), rule.flag(
                rule.describe()
            )
        case AccountDrain(max_ratio):
            month = format_month("txn_date")
            detector = partial(arrays.drained_months, ratio=Fraction(str(max_ratio)))
            return detector, rule.flag(
                rule.describe(
                    month, first_metric, second_metric, F.expr("figure_2 * 0.1")
                ),
                month,
            )
    raise TypeError(f"{rule} cannot run on arrays.")


def _should_vectorize(transactions: DataFrame, rules: Sequence[Rule]) -> bool:
    """Return whether the input is large, its column types match the schema, and all rules are of built-in types."""
    matches_schema = set(transactions.dtypes) <= {
        (field.name, field.type) for field in TRANSACTIONS.fields
    }
    return (
        matches_schema
        and set(map(type, rules)) <= set(map(type, RULES))
        and outgrows_cores(transactions)
    )


def _find_hits_vectorized(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules with one shuffle, formatting descriptions only for hits. Each account must fit in one task."""
    missing_fields = (
        field for field in TRANSACTIONS.fields if field.name not in transactions.columns
    )
    padded = transactions.withColumns(
        {field.name: F.lit(None).cast(field.type) for field in missing_fields}
    )
    type_sql = f"CASE txn_type WHEN 'DEBIT' THEN {arrays.DEBIT} WHEN 'CREDIT' THEN {arrays.CREDIT} ELSE {arrays.OTHER} END"
    kind_sql = f"tinyint(if({COMPLETED}, {type_sql}, {arrays.UNSETTLED})) AS kind"
    projected = padded.selectExpr(
        *_ROW, kind_sql, "bigint(amount * 100) AS cents", "merchant_country"
    )

    detectors, flags = zip(*map(_vectorize_rule, rules), strict=True)
    schema = StructType(
        [
            *projected.schema.toNullable(),
            *(StructField(c, LongType()) for c in arrays.FINDING_COLUMNS),
        ]
    )
    partitioned = repartition_narrow_rows(
        projected.where("account_id IS NOT NULL"), "account_id"
    )
    hits = partitioned.mapInArrow(partial(arrays.find_all, detectors), schema)

    rule_index = F.col("rule")
    is_txn_hit = rule_index.isin(
        [index for index, rule in enumerate(rules) if rule.flags_transactions]
    )
    flag = first_match(
        *((rule_index == index, flag) for index, flag in enumerate(flags))
    )
    txn_columns = {
        name: F.when(is_txn_hit, F.col(name)) for name in ("transaction_id", "txn_date")
    }
    return (
        with_column_evaluated_once(hits, "flag", flag)
        .withColumns(txn_columns)
        .select(*_ROW, "flag.*")
    )


def find_hits(
    transactions: DataFrame,
    rules: Sequence[Rule] = RULES,
    drawn_from: DataFrame | None = None,
    busy: dict[int, int] | None = None,
) -> DataFrame:
    """Return one row per rule hit.

    `drawn_from` is an optional superset of `transactions` that is cheaper to sample. To skip sampling, pass as `busy`
    the skewed accounts already detected by a `History` of the same rows.
    """
    history = History(transactions.select(required_columns(rules)), drawn_from)
    if busy is not None:
        history.busy_accounts = busy
    return _evaluate_rules(history, rules)


def apply_rules(
    transactions: DataFrame,
    accounts: DataFrame,
    rules: Sequence[Rule] = RULES,
    months: DataFrame | None = None,
) -> DataFrame:
    """Return rule hits on known accounts, with their customer IDs. `months` accepts precomputed `account_months`."""
    history = History(transactions.select(required_columns(rules)))
    if months is not None:
        history.months = months
    if months is None and _should_vectorize(history.transactions, rules):
        non_skewed, skewed_history = history.split()
        hits = union_all(
            [
                _find_hits_vectorized(non_skewed, rules),
                *([_evaluate_rules(skewed_history, rules)] if skewed_history else []),
            ]
        )
    else:
        hits = _evaluate_rules(history, rules)
    skewed_accounts = (
        history.busy_accounts if any(rule.flags_transactions for rule in rules) else {}
    )
    return lookup_join(
        hits,
        account_owners(accounts),
        "account_id",
        spread_by="transaction_id",
        busy=skewed_accounts,
    ).select(
        "transaction_id",
        "account_id",
        "customer_id",
        "flag_type",
        "flag_month",
        "severity",
        "description",
    )
