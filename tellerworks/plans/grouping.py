"""High-cardinality aggregations that output about as many rows as they read, except for a few hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.labels import isin_integers
from tellerworks.plans.joins import busy_keys
from tellerworks.plans.sizes import outgrows_cores, tasks_needed

BUSY_KEY_ROWS = 50_000
# A task holds its rows in the partial aggregate, the final aggregate and a window's sort.
_COPIES_HELD = 3


def reduce_in_bounded_tasks(
    df: DataFrame, key: Sequence[str], reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `reduce(df)` in tasks of bounded size. Later windows over `key` need no further shuffle.

    `reduce` must group by at least `key`, preserve column names, and give the same result on partially aggregated
    input, as sum and max do. Hot keys are pre-aggregated before their rows are shuffled to a single task.
    """
    if not outgrows_cores(df):
        return reduce(df)
    num_partitions = _COPIES_HELD * tasks_needed(df)
    key_hash_sql = f"xxhash64({', '.join(key)})"
    if hot_keys := busy_keys(df, F.expr(key_hash_sql), BUSY_KEY_ROWS):
        is_hot_key = isin_integers(key_hash_sql, hot_keys)
        df = df.where(~is_hot_key).unionByName(reduce(df.where(is_hot_key)))
    return reduce(df.repartition(num_partitions, *key))
