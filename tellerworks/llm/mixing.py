"""Mix sources to target weights using Sainte-Lague apportionment and built-in Spark functions.

The mix is measured in fixed-size blocks. Blocks are allocated to sources in proportion to their targets, then to
each source's shards in proportion to their sizes. Each shard fills its integer quota independently, with full passes
over its documents plus one contiguous range of blocks. The seed determines the document order and the range's start.
The shard count is about the square root of a source's row count, so even the largest is never sorted in one task.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from tellerworks.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    unpack_row,
    pack_row,
    word_count,
)
from tellerworks.plans.joins import lookup_join
from tellerworks.plans.reuse import materialize

MIN_FULL_SHARD_SIZE = 128


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The target size is `budget` times the corpus size, with at most `max_passes` passes per source."""

    budget: float = 1.0
    max_passes: int = 3
    block_size: int = 64
    seed: int = 0


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Return a column that maps each source to its weight, defaulting to zero for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def plan_mix(
    documents: DataFrame, size: Column, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how much of each document to include in the mix.

    `size` is a document's length in any unit, such as tokens. `weight` is evaluated on a table with one row per
    `source` and its `source_size`. Adds `size`, `source_size`, the source's `target`, and the sampled amount `taken`,
    made up of full `copies` and the range from `part_start` up to `part_end`. At most two documents per shard are
    partially sampled. A source is within one block of its target, or one block per shard if it reaches `max_passes`.

    - A null source is treated as its own source. A null or negative size or weight counts as zero.
    - Every row is a separate document, even if its id is null or duplicated.
    - Sampling depends on the config and on each row's id, size and `text` (if present), not on row order or
      partitioning. Rows of a source that match on all of these are interchangeable.
    """
    hash_cols = [
        f"row.{name}" for name in ("doc_id", "text") if name in documents.columns
    ]
    rows = documents.select(
        pack_row(),
        F.struct("source").alias("origin"),
        F.greatest(size, F.lit(0)).cast("long").alias("size"),
    ).withColumn("lot", F.xxhash64(*hash_cols, "size", F.lit(config.seed)))
    shard_count = F.ceil(
        F.count("*") / F.greatest(F.sqrt(F.count("*")), F.lit(MIN_FULL_SHARD_SIZE))
    )
    shards_per_source = rows.groupBy("origin").agg(shard_count.alias("shards"))
    with_shard_count = lookup_join(
        rows, shards_per_source, "origin", spread_by="lot", measure=True
    )
    sharded = with_shard_count.withColumn("shard", F.pmod("lot", "shards"))
    shards = materialize(
        sharded.groupBy("origin", "shard").agg(F.sum("size").alias("shard_size"))
    )

    preceding_rows = (
        Window.partitionBy("origin", "shard")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    planned = sharded.join(
        _plan_shard_selections(shards, weight, config), ["origin", "shard"]
    )
    planned = planned.withColumn(
        "offset", F.zeroifnull(F.sum("size").over(preceding_rows))
    )
    start, end = (
        F.least(F.greatest(F.col(bound) - F.col("offset"), F.lit(0)), "size")
        for bound in ("start", "end")
    )
    is_full = (end - start == F.col("size")) & (F.col("size") > 0)
    is_partial = (start < end) & ~is_full
    return unpack_row(
        planned,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=F.col("passes") * F.col("size") + end - start,
        copies=F.when(
            F.col("size") > 0, F.col("passes") + is_full.cast("int")
        ).otherwise(0),
        part_start=F.when(is_partial, start),
        part_end=F.when(is_partial, end),
    )


def mix_documents(
    documents: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix, measured in words, with one row per document `copy` (numbered from 1) and its `n_words`.

    If the last copy is partial, its `text` contains only the sampled words. Documents with no words are dropped.
    See `plan_mix` for weights and edge cases.
    """
    packed = documents.select(pack_row(without_text=True), "doc_id", "source", "text")
    plan = plan_mix(packed, word_count(F.col("text")), weight, config).where(
        "taken > 0"
    )
    words = F.regexp_extract_all(
        "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    part_size = F.col("part_end") - F.col("part_start")
    part_text = F.array_join(
        F.slice(words, (F.col("part_start") + 1).cast("int"), part_size.cast("int")), ""
    )

    def build_copy(copy_number: Column) -> Column:
        full = F.struct(
            "text", copy_number.alias("copy"), F.col("size").alias("n_words")
        )
        partial = F.struct(
            part_text.alias("text"),
            copy_number.alias("copy"),
            part_size.alias("n_words"),
        )
        return F.when(copy_number <= F.col("copies"), full).otherwise(partial)

    copies = F.transform(
        F.sequence(F.lit(1), F.expr("int(copies) + int(part_start IS NOT NULL)")),
        build_copy,
    )
    # Unpack before exploding, because Spark can lose a column when it prunes struct fields beneath a generator.
    # Use explode_outer because explode would compute the copies again for a filter that never removes a row.
    mix = unpack_row(plan, copy=copies).withColumn("copy", F.explode_outer("copy"))
    return mix.withColumns(
        {name: F.col("copy")[name] for name in ("text", "copy", "n_words")}
    )


def _plan_shard_selections(
    shards: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Compute each shard's full `passes` and the `start` and `end` of the range that fills its remaining quota."""
    sources = (
        shards.groupBy("origin")
        .agg(F.sum("shard_size").alias("source_size"))
        .withColumn("source", F.col("origin.source"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "budget", config.budget * F.sum("source_size").over(Window.partitionBy())
        )
    )
    cap = config.max_passes * F.col("source_size")
    sources = allocate_capped_shares(
        sources, F.col("budget"), F.col("weight"), cap, "target"
    )
    sources = sources.withColumn(
        "all_blocks",
        F.round(F.sum("target").over(Window.partitionBy()) / config.block_size),
    )
    sources = allocate_sainte_lague(
        sources, "origin", F.col("target"), F.col("all_blocks"), "blocks"
    )

    joined = shards.join(
        sources.select("origin", "source_size", "target", "blocks"), "origin"
    )
    quotas = allocate_sainte_lague(
        joined,
        "shard",
        F.col("shard_size"),
        F.col("blocks"),
        "quota",
        within=["origin"],
    )
    shard_size = F.greatest("shard_size", F.lit(1))
    sample_size = F.least(
        F.col("quota") * config.block_size, config.max_passes * F.col("shard_size")
    )
    remainder = sample_size % shard_size
    n_starts = F.floor((shard_size - remainder) / config.block_size) + 1
    start = (
        F.pmod(F.xxhash64("origin", "shard", F.lit(config.seed)), n_starts)
        * config.block_size
    )
    selection = {
        "passes": F.floor(sample_size / shard_size),
        "start": start,
        "end": start + remainder,
    }
    return quotas.withColumns(selection).select(
        "origin", "shard", "source_size", "target", *selection
    )
