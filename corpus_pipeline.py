"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes a session, the previous stage's output, and the input directory. All but the last preserve the
input columns. Null, empty, long and duplicate rows are handled as documented by each operator, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerworks.llm.decontamination import drop_contaminated
from tellerworks.llm.documents import WORD_PATTERN, unpack_row, pack_row
from tellerworks.llm.line_chunks import remove_repeated_chunks
from tellerworks.llm.mixing import mix_documents
from tellerworks.llm.quality import filter_by_quality
from tellerworks.llm.queries import quality_model, read, source_weight
from tellerworks.llm.simhash import drop_near_duplicates
from tellerworks.plans.reuse import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in `sf_dir`."""
    return filter_by_quality(docs, quality_model(docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and drop documents left with no words as a result."""
    cleaned = remove_repeated_chunks(
        docs.select(pack_row(without_text=True), "doc_id", "text")
    )
    remaining = cleaned.where(
        (F.col("n_removed_chunks") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return _refresh_n_chars(unpack_row(remaining, text=F.col("text")))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, returning one row per `copy` of each sampled document, with its `n_words`."""
    return _refresh_n_chars(mix_documents(docs, source_weight()))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if the column exists, since the text may have been shortened."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
