"""NumPy implementations of the fraud rules, for partitions that hold all rows of each of their accounts.

On a large ledger this lets all rules share one shuffle of narrow rows and one sort. Amounts are integer cents and
timestamps are microseconds, so every comparison is exact.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import timedelta
from fractions import Fraction
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Codes for the `kind` column. All except UNSETTLED are completed transactions.
UNSETTLED, DEBIT, CREDIT, OTHER = range(4)
FINDING_COLUMNS = ("rule", "figure_0", "figure_1", "figure_2")

_MICROSECOND = timedelta(microseconds=1)
_NULL_TIMESTAMP = -(2**63)

# The indices of the matching rows, followed by up to three arrays of metrics for those rows.
HitArrays = tuple[np.ndarray, ...]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TransactionArrays:
    """A partition's transactions sorted by account and timestamp, with null timestamps first in each account."""

    def __init__(self, table: pa.Table):
        account_ids = table["account_id"].to_numpy()
        timestamps = (
            table["txn_date"].cast(pa.int64()).fill_null(_NULL_TIMESTAMP).to_numpy()
        )
        order = np.lexsort((timestamps, account_ids))
        self.rows = table.take(order)
        self.account = account_ids[order]
        self.time = timestamps[order]
        self.kind, self.cents = (
            self.rows["kind"].to_numpy(),
            self.rows["cents"].fill_null(0).to_numpy(),
        )


def _find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal keys, and each row's run id."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


def _widen_to_fit(values: np.ndarray, factor: int) -> np.ndarray:
    """Upcast `values` to Python integers if multiplying by `factor` could overflow int64."""
    return (
        values
        if int(np.abs(values).max(initial=1)) * factor < 2**63
        else values.astype(object)
    )


def _max_run_length(run_ids: np.ndarray) -> int:
    return int(np.bincount(run_ids).max(initial=1))


def _exceeds_multiple(
    left: np.ndarray, multiple: Fraction, right: np.ndarray
) -> np.ndarray:
    numerator, denominator = multiple.as_integer_ratio()
    return (
        _widen_to_fit(left, denominator) * denominator
        > _widen_to_fit(right, abs(numerator)) * numerator
    )


def _divide_half_up(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Divide and round to the nearest integer, with ties away from zero. `divisor` must be positive."""
    return np.sign(dividend) * (
        (_widen_to_fit(np.abs(dividend), 2) * 2 // divisor + 1) // 2
    )


def large_debits(
    postings: TransactionArrays, multiple: Fraction, with_credits: bool
) -> HitArrays:
    """Return debits above `multiple` times their account's mean amount, along with that mean in cents."""
    run_starts, run_ids = _find_runs(postings.account)
    is_debit = postings.kind == DEBIT
    cents = _widen_to_fit(postings.cents, _max_run_length(run_ids))
    in_baseline = postings.kind != UNSETTLED if with_credits else is_debit
    sums, counts = (
        np.add.reduceat(values, run_starts)[run_ids]
        for values in (cents * in_baseline, in_baseline.astype(np.int64))
    )
    has_amount = postings.rows["cents"].is_valid().to_numpy()
    hits = np.flatnonzero(
        is_debit & has_amount & _exceeds_multiple(cents * counts, multiple, sums)
    )
    return hits, _divide_half_up(sums[hits], counts[hits])


def bursts(postings: TransactionArrays, others: int, reach: timedelta) -> HitArrays:
    """Return dated rows with at least `others` other completed transactions on the same account within `reach`."""
    dated_indices = np.flatnonzero(postings.time != _NULL_TIMESTAMP)
    window_micros = reach // _MICROSECOND
    # Build one monotonic time axis for all accounts. Longer gaps and account boundaries just exceed the window.
    gaps = np.minimum(
        np.diff(postings.time[dated_indices], prepend=0), window_micros + 1
    )
    gaps[_find_runs(postings.account[dated_indices])[0]] = window_micros + 1
    time_axis = np.cumsum(_widen_to_fit(gaps, len(gaps) + 1))
    is_completed = postings.kind[dated_indices] != UNSETTLED
    completed_times = time_axis[is_completed]
    window_counts = np.searchsorted(
        completed_times, time_axis + window_micros, "right"
    ) - np.searchsorted(completed_times, time_axis - window_micros, "left")
    return (dated_indices[window_counts - is_completed >= others],)


def wakeups(postings: TransactionArrays, quiet: timedelta) -> HitArrays:
    """Return completed transactions that end a dormant period longer than `quiet`, along with its duration."""
    completed_indices = np.flatnonzero(
        (postings.kind != UNSETTLED) & (postings.time != _NULL_TIMESTAMP)
    )
    account_ids = postings.account[completed_indices]
    timestamps = postings.time[completed_indices]
    gaps = np.diff(timestamps, prepend=0)
    is_reactivation = gaps > quiet // _MICROSECOND
    is_reactivation[_find_runs(account_ids)[0]] = False
    run_starts, run_ids = _find_runs(account_ids, timestamps)
    first_in_run = run_starts[run_ids]
    hits = np.flatnonzero(is_reactivation[first_in_run])
    return completed_indices[hits], gaps[first_in_run[hits]]


def first_visits(postings: TransactionArrays, home: str) -> HitArrays:
    """Return completed foreign transactions that are undated or the earliest for their account and country."""
    countries = postings.rows["merchant_country"].combine_chunks()
    is_foreign = (
        pc.not_equal(countries, home).fill_null(False).to_numpy(zero_copy_only=False)
    )
    foreign_indices = np.flatnonzero(is_foreign & (postings.kind != UNSETTLED))
    is_dated = postings.time[foreign_indices] != _NULL_TIMESTAMP
    country_ids = (
        countries.take(foreign_indices[is_dated]).dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(country_ids, kind="stable")
    dated_indices = foreign_indices[is_dated][order]
    run_starts, run_ids = _find_runs(
        country_ids[order], postings.account[dated_indices]
    )
    timestamps = postings.time[dated_indices]
    return (
        np.concatenate(
            [
                foreign_indices[~is_dated],
                dated_indices[timestamps == timestamps[run_starts][run_ids]],
            ]
        ),
    )


def drained_months(postings: TransactionArrays, ratio: Fraction) -> HitArrays:
    """Return one row per account and month where income is positive and expenses exceed `ratio` times income.

    The metrics are income, expenses, and the overspend in tenths of a percent of income.
    """
    months = postings.time.view("datetime64[us]").astype("datetime64[M]").view(np.int64)
    run_starts, run_ids = _find_runs(postings.account, months)
    cents = _widen_to_fit(postings.cents, _max_run_length(run_ids))
    income, expenses = (
        np.add.reduceat(cents * (postings.kind == kind), run_starts)
        for kind in (CREDIT, DEBIT)
    )
    hits = np.flatnonzero((income > 0) & _exceeds_multiple(expenses, ratio, income))
    income, expenses = (
        _widen_to_fit(totals[hits], 2000) for totals in (income, expenses)
    )
    return (
        run_starts[hits],
        income,
        expenses,
        _divide_half_up((expenses - income) * 1000, income),
    )


def find_all(
    rules: Sequence[Callable[[TransactionArrays], HitArrays]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that match each rule, with the rule's index and metrics appended as `FINDING_COLUMNS`."""
    if not (non_empty_batches := [batch for batch in batches if len(batch)]):
        return
    postings = TransactionArrays(pa.Table.from_batches(non_empty_batches))
    for rule_index, rule in enumerate(rules):
        hits, *metrics = rule(postings)
        findings = postings.rows.take(hits)
        zeros = np.zeros(len(hits), np.int64)
        for name, column in zip(
            FINDING_COLUMNS,
            chain([zeros + rule_index], metrics, repeat(zeros)),
            strict=False,
        ):
            findings = findings.append_column(name, pa.array(column, pa.int64()))
        yield from findings.to_batches()
