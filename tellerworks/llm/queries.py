"""Corpus queries with production settings. Each takes a Spark session and an input folder.

The folder contains `documents`, `labels`, `benchmark`, `embeddings` and `pages` as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerworks.llm.decontamination import find_leaks
from tellerworks.llm.documents import WHITESPACE_PATTERN, word_count
from tellerworks.llm.line_chunks import remove_repeated_chunks
from tellerworks.llm.mixing import plan_mix
from tellerworks.llm.quality import QualityModel, fit_quality_model, score_quality
from tellerworks.llm.secret_model import fit_secret_model
from tellerworks.llm.secret_rules import RULES
from tellerworks.llm.secret_scan import LEARNED, find_secrets, label_by_rules
from tellerworks.llm.simhash import group_near_duplicates
from tellerworks.llm.site_templates import extract_main_text, learn_templates
from tellerworks.llm.substrings import remove_repeated_passages
from tellerworks.llm.token_counts import count_tokens
from tellerworks.llm.top_k import quantize, top_k
from tellerworks.plans.reuse import materialize

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from the input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of all ids whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Fit a quality classifier on the folder's labels, excluding the held-out set."""
    return fit_quality_model(
        documents, read(documents.sparkSession, folder, "labels").where(~is_held_out())
    )


def source_weight() -> Column:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, ordered by name with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by inner product, with vectors quantized to 1/256."""
    vectors = read(spark, folder, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word sequences and return each document's word counts and a digest of its remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256")
    return remove_repeated_passages(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", digest
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length.

    `tokenizer_folder` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    counts = count_tokens(read(spark, folder, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether its label was held out from training."""
    documents = read(spark, folder, "documents")
    scored = score_quality(documents, quality_model(documents, folder))
    prediction = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        prediction.alias("predicted"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized mix with at most three passes."""
    sizes = read(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    plan = plan_mix(materialize(sizes), F.col("size"), source_weight())
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matching item ids."""
    with_leaks = find_leaks(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return with_leaks.selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "leaks.item_id AS item_ids"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence, and count the chunks removed per document."""
    deduplicated = remove_repeated_chunks(read(spark, folder, "documents"))
    return deduplicated.select("doc_id", "text", "n_chunks", "n_removed_chunks")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, counts per rule, and a digest of the rule-based matches.

    For an assignment, the match spans from the name to the end of the value.
    """
    documents = read(spark, folder, "documents")
    scanned = find_secrets(documents, fit_secret_model(label_by_rules(documents)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        text = F.concat_ws(":", kind, start, secret["end"])
        return F.struct(
            start, F.array_position(F.lit([*RULES, LEARNED]), kind), text.alias("text")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["text"], ","
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(LEARNED)).cast("long").alias("n_learned"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id among its near duplicates."""
    groups = group_near_duplicates(read(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page and count the subtrees that match its site's template."""
    pages = read(spark, folder, "pages")
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted = extract_main_text(pages, learn_templates(pages))
    return extracted.select("page_id", "url", "text", n_chars, "n_template_subtrees")
