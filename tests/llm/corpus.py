"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.plans.frames import literal_rows

SYLLABLES = "ka lo mi ren tas vu ée ñor sch ib ol ax pe dru fen gal".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "content",
    "result",
    "lot",
    "shard",
    "origin",
    "starts",
    "host",
    "offset",
    "a.b c",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\n\n",
    "a\x00b     😀 ß İ",
    "x" * 70_000,
)


def generate_text(seed, num_words: int) -> str:
    """Generate deterministic text from synthetic words, with little overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts, numbered from 0, or from (doc_id, text) pairs."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return literal_rows(spark, pairs, "doc_id long, text string").repartition(
        num_partitions
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(result: DataFrame) -> None:
    table = result.toArrow()
    assert len(table) and all(
        set(table[name].to_pylist()) == {f"own {name}"} for name in COLLIDING_COLUMNS
    )


def assert_native_plan(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
    )
