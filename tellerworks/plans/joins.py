"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerworks.plans.frames import literal_rows
from tellerworks.plans.reuse import materialize
from tellerworks.plans.sizes import (
    fits_broadcast,
    join_tasks_needed,
    estimate_fits_broadcast,
    shuffle_partitions,
)

SAMPLE_FRACTION = 0.01
ROWS_PER_SALT = 10_000
# A key is hot above this fraction of one shuffle partition's rows, so there are at most four per partition.
BUSY_SHARE = 0.25
SIEVE_WORDS = 2**20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    drawn_from: DataFrame | None = None,
    measure: bool = False,
    busy: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key. Supports inner, left, semi and anti joins.

    The result is the same as a plain join. Input sizes only determine the join strategy:

    - If `lookup_df` is within the session's broadcast threshold, it is broadcast. With `measure`, a lookup
      that has large inputs but is likely small is materialized first to get its actual size.
    - If `df` is small instead, as in a micro-batch, only the lookup rows matching its keys are broadcast.
    - Otherwise both sides are shuffled, and each hot key, including null, is salted across several tasks
      by the hash of `spread_by`. The task count scales with the input to keep task size bounded.

    `drawn_from` is an optional DataFrame that is cheaper to read than `df` and contains all of its keys. For a
    single integer key, pass an earlier `busy_keys` result as `busy` to skip sampling.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    source_df = df if drawn_from is None else drawn_from
    if measure and not fits_broadcast(lookup_df):
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    if fits_broadcast(source_df):
        pruned = lookup_df.join(
            F.broadcast(source_df.select(join_keys).coalesce(1).distinct()),
            join_keys,
            "left_semi",
        )
        return df.join(F.broadcast(pruned), join_keys, how)
    key_expr = F.col(join_keys[0])
    if busy is None:
        key_expr = F.xxhash64(
            *(F.col(key).cast(df.schema[key].dataType) for key in join_keys)
        )
        busy = busy_keys(source_df, key_expr, ROWS_PER_SALT)
    if not busy:
        return _join_in_bounded_tasks(df, lookup_df, join_keys, how)
    salted_df, replicated_df = _salt_join_inputs(
        df, lookup_df, key_expr, spread_by, busy
    )
    return _join_in_bounded_tasks(
        salted_df, replicated_df, [*join_keys, "_salt"], how
    ).drop("_salt")


def _join_in_bounded_tasks(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with an explicit partition count when the inputs are large.

    Spark coalesces partitions by compressed size, and keys compress so well that each task would sort millions.
    """
    spark = df.sparkSession
    min_tasks = join_tasks_needed(df, lookup_df)
    if min_tasks <= spark.sparkContext.defaultParallelism or estimate_fits_broadcast(
        lookup_df
    ):
        return df.join(lookup_df, join_keys, how)
    num_tasks = max(min_tasks, shuffle_partitions(spark))
    return df.repartition(num_tasks, *join_keys).join(
        lookup_df.repartition(num_tasks, *join_keys), join_keys, how
    )


def _salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    key_expr: Column,
    spread_by: str,
    busy: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides. Only lookup rows whose `key_expr` is in `busy` are replicated, once per salt."""
    spark = df.sparkSession
    rows_per_salt = max(
        ROWS_PER_SALT, int(sum(busy.values()) * BUSY_SHARE) // shuffle_partitions(spark)
    )
    salt_counts = [
        (hot_key, row_count // rows_per_salt + 1) for hot_key, row_count in busy.items()
    ]
    salts_df = F.broadcast(
        literal_rows(spark, salt_counts, "_marker bigint, _salts bigint")
    )

    is_hot_key = key_expr == F.col("_marker")
    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(spread_by), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = df.join(salts_df, is_hot_key, "left").select(
        *df.columns, row_salt.alias("_salt")
    )
    replicated_df = lookup_df.join(salts_df, is_hot_key, "left").select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted_df, replicated_df


def busy_keys(df: DataFrame, key: Column, more_rows_than: int) -> dict[Any, int]:
    """Sample `df` and return the estimated row count of each hot `key` value with over `more_rows_than` rows."""
    approx_count = F.round(F.count("*") / SAMPLE_FRACTION).cast("bigint")
    counts = (
        df.select(key.alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .agg(approx_count.alias("rows"))
    )
    partition_rows = counts.agg(
        F.sum("rows") / shuffle_partitions(df.sparkSession)
    ).scalar()
    return dict(
        counts.where(
            F.col("rows")
            > F.greatest(partition_rows * BUSY_SHARE, F.lit(more_rows_than))
        ).collect()
    )


def bloom_filter(df: DataFrame, keys_df: DataFrame, key_hash: str) -> DataFrame:
    """Keep rows whose 64-bit `key_hash` is in `keys_df`, plus a few false positives, without shuffling `df`.

    The Bloom filter sets two bits in one word per value. At most `SIEVE_WORDS` words are broadcast.
    """
    word_index = F.expr(f"{key_hash} & {SIEVE_WORDS - 1}")
    bitmask = F.expr(
        f"shiftleft(1L, int({key_hash} >>> 58)) | shiftleft(1L, int({key_hash} >>> 52))"
    )
    bitset_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bitset_df), might_contain, "left_semi")


def filter_by_id_range(
    df: DataFrame, reference_df: DataFrame, row_id: str
) -> DataFrame:
    """Filter `df` to the min/max `row_id` range of `reference_df`, so Parquet can skip files outside it."""
    min_id, max_id = reference_df.agg(F.min(row_id), F.max(row_id)).first()
    return df.where(F.col(row_id).between(min_id, max_id))


def with_exists_flag(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    name: str,
    *,
    spread_by: str,
    drawn_from: DataFrame | None = None,
    usually: bool | None = None,
) -> DataFrame:
    """Add a boolean column `name` indicating whether each row's `on` key exists in `lookup_df`.

    The key must be unique in `lookup_df`. See `lookup_join`.

    `usually` is an optional hint for the flag's most common value. With it, if both sides are large, only their
    keys are shuffled to find the exceptions, and `df` is joined to those. A wrong hint only affects performance.
    """
    source_df = df if drawn_from is None else drawn_from
    is_present = F.isnotnull(name)
    if (
        usually is not None
        and not fits_broadcast(lookup_df)
        and not fits_broadcast(source_df)
    ):
        probe = source_df.select(on, F.col(spread_by).alias("_row")).where(
            F.isnotnull(on)
        )
        exceptions = lookup_join(
            probe,
            lookup_df.select(on),
            on,
            "left_anti" if usually else "left_semi",
            spread_by="_row",
        )
        lookup_df = materialize(exceptions.select(on).distinct())
        if usually:
            is_present = F.isnotnull(on) & F.isnull(name)
    flagged_keys = lookup_df.select(on, F.lit(True).alias(name))
    joined = lookup_join(
        df, flagged_keys, on, "left", spread_by=spread_by, drawn_from=drawn_from
    )
    return joined.select(*df.columns, is_present.alias(name))


def filter_unprocessed(
    df: DataFrame, journal: DataFrame, row_id: str, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Return rows whose id is not in `journal`, reading only the overlapping id range. See `lookup_join`."""
    seen_ids = filter_by_id_range(
        journal.select(row_id), df if drawn_from is None else drawn_from, row_id
    )
    return lookup_join(
        df, seen_ids, row_id, "left_anti", spread_by=row_id, drawn_from=drawn_from
    ).select(df.columns)
