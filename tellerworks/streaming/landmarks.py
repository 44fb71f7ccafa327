"""Per-account state for the new-country and dormancy rules, kept in Spark's state store.

An account's landmarks are its first transaction in each foreign country, and its first and last transactions in each
time bucket, where a bucket spans one dormancy period. No other row can affect either rule, whatever arrives later.
State is keyed by account hash bucket and each bucket is processed as one array, so the number of Python calls does
not grow with the number of accounts. A batch reads and writes only the buckets of its own accounts.
"""

import sys
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tellerworks.functions.dates import (
    interval,
    timestamp_ntz_lit,
    interval_since_year_one,
    time_bucket,
)
from tellerworks.operators.cash_flow import COMPLETED
from tellerworks.operators.fraud import DormantWakeup, NewCountry

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCOUNT_BUCKETS = 2_048

# A visit is a completed transaction. An encoded array has one row per field below, plus one for the country ID.
_NUMERIC_COLUMNS = ("account_id", "time", "transaction_id", "cell")
_VISIT_SCHEMA = "account_id long, time long, transaction_id long, cell long, merchant_country string"
# Replaces null, because pandas converts integer columns with nulls to floats and loses precision.
_NULL_SENTINEL = -(2**63)
_HOME_COUNTRY_ID = -1


def track_landmark_changes(
    transactions: DataFrame,
    new_country_rule: NewCountry,
    dormancy_rule: DormantWakeup,
    buckets: int = ACCOUNT_BUCKETS,
) -> DataFrame:
    """Emit the landmarks of the accounts each batch changes, flagged `was` (before the batch) and `is_now` (after).

    An undated foreign row is always a hit and affects no other row, so it is emitted once and not kept in state.
    The number of `buckets` must stay fixed for the lifetime of the stream.
    """
    txn_date = F.col("txn_date")
    null_sentinel = F.lit(_NULL_SENTINEL)
    microseconds = (
        interval_since_year_one(txn_date).cast("decimal(20,6)") * 10**6
    ).cast("long")
    visits = transactions.where(f"{COMPLETED} AND account_id IS NOT NULL").select(
        "account_id",
        F.coalesce(microseconds, null_sentinel).alias("time"),
        F.coalesce("transaction_id", null_sentinel).alias("transaction_id"),
        F.coalesce(time_bucket(txn_date, dormancy_rule.quiet), null_sentinel).alias(
            "cell"
        ),
        F.when(new_country_rule.is_abroad(), F.col("merchant_country")).alias(
            "merchant_country"
        ),
    )
    output_schema = f"{_VISIT_SCHEMA}, was boolean, is_now boolean"
    state_schema = "landmarks binary, countries array<string>"
    return (
        visits.mapInPandas(_prune_before_shuffle, _VISIT_SCHEMA)
        .withColumn("bucket", F.pmod(F.xxhash64("account_id"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_landmark_state,
            output_schema,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            "account_id",
            F.nullif("transaction_id", null_sentinel).alias("transaction_id"),
            *("merchant_country", "was", "is_now"),
            (
                timestamp_ntz_lit(datetime.min)
                + interval(timedelta.resolution) * F.nullif("time", null_sentinel)
            ).alias("txn_date"),
            F.lit("COMPLETED").alias("status"),
        )
    )


def _starts(keys: np.ndarray) -> np.ndarray:
    """Return a mask of group starts: the columns of `keys` that differ from the previous column."""
    is_start = np.ones(keys.shape[1], bool)
    is_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return is_start


def _is_earliest_in_group(
    timestamps: np.ndarray, *group_keys: np.ndarray
) -> np.ndarray:
    """Return a mask of the timestamps equal to the first in their group. Each group must be contiguous."""
    is_start = _starts(np.stack(group_keys))
    return timestamps == timestamps[is_start][is_start.cumsum() - 1]


def _distinct_visit_indices(visits: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct visit, sorted by account and time."""
    order = np.lexsort(visits[::-1])
    return order[_starts(visits[:, order])]


def _landmark_mask(visits: np.ndarray) -> np.ndarray:
    """Return a mask of the landmarks in `visits`, which must be sorted by account and time."""
    account_ids, timestamps, _, time_buckets, country_ids = visits
    is_dated = timestamps != _NULL_SENTINEL
    is_abroad = country_ids != _HOME_COUNTRY_ID
    is_first_or_last = (
        _is_earliest_in_group(timestamps, account_ids, time_buckets)
        | _is_earliest_in_group(
            timestamps[::-1], account_ids[::-1], time_buckets[::-1]
        )[::-1]
    )
    is_landmark = np.where(is_dated, is_first_or_last, is_abroad)
    foreign_indices = np.flatnonzero(is_dated & is_abroad)
    foreign_indices = foreign_indices[
        np.argsort(country_ids[foreign_indices], kind="stable")
    ]
    is_landmark[foreign_indices] |= _is_earliest_in_group(
        timestamps[foreign_indices],
        account_ids[foreign_indices],
        country_ids[foreign_indices],
    )
    return is_landmark


def _encode_visits(pdf: pd.DataFrame, country_to_id: dict[str, int]) -> np.ndarray:
    """Encode visits as an integer array, adding unseen countries to `country_to_id` in place."""
    codes, country_names = pd.factorize(pdf["merchant_country"].to_numpy())
    country_ids = np.array(
        [
            *(
                country_to_id.setdefault(name, len(country_to_id))
                for name in country_names
            ),
            _HOME_COUNTRY_ID,
        ]
    )
    return np.stack(
        [
            *(pdf[name].to_numpy(np.int64) for name in _NUMERIC_COLUMNS),
            country_ids[codes],
        ]
    )


def _decode_visits(
    visits: np.ndarray, country_to_id: dict[str, int], **extra_columns: np.ndarray
) -> pd.DataFrame:
    country_names = np.array([*country_to_id, None], object)[visits[-1]]
    return pd.DataFrame(
        {
            **dict(zip(_NUMERIC_COLUMNS, visits[:-1], strict=True)),
            "merchant_country": country_names,
            **extra_columns,
        }
    )


def _prune_before_shuffle(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce each chunk to its landmarks on the map side, so that a skewed account shuffles only a few rows."""
    for chunk in chunks:
        country_to_id = {}
        visits = _encode_visits(chunk, country_to_id)
        visits = visits[:, _distinct_visit_indices(visits)]
        yield _decode_visits(visits[:, _landmark_mask(visits)], country_to_id)


def _update_landmark_state(
    _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    compressed, country_names = state.get if state.exists else (zlib.compress(b""), [])
    country_to_id = {name: country_id for country_id, name in enumerate(country_names)}
    previous_landmarks = np.frombuffer(zlib.decompress(compressed), "<i8").reshape(
        len(_NUMERIC_COLUMNS) + 1, -1
    )
    visits = np.hstack(
        [
            previous_landmarks,
            *(_encode_visits(chunk, country_to_id) for chunk in chunks),
        ]
    )
    distinct_indices = _distinct_visit_indices(visits)
    visits = visits[:, distinct_indices]
    was_landmark = distinct_indices < previous_landmarks.shape[1]
    is_landmark = _landmark_mask(visits)
    if (was_landmark != is_landmark).any():
        account_ids, timestamps = visits[:2]
        current_landmarks = visits[:, is_landmark & (timestamps != _NULL_SENTINEL)]
        state.update(
            (
                zlib.compress(
                    current_landmarks.astype("<i8").tobytes(), zlib.Z_BEST_SPEED
                ),
                list(country_to_id),
            )
        )
        output_mask = (was_landmark | is_landmark) & np.isin(
            account_ids, account_ids[was_landmark != is_landmark]
        )
        yield _decode_visits(
            visits[:, output_mask],
            country_to_id,
            was=was_landmark[output_mask],
            is_now=is_landmark[output_mask],
        )
