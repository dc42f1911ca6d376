"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a Spark session, the previous stage's output, and the data directory, which also
holds the `labels` and `benchmark` tables. All stages but the last preserve their input columns.
Null or empty texts pass every stage and produce no tokens, and empty input gives empty output.
Texts are never truncated. Deduplication keeps the smallest id and collapses duplicate rows.

Line deduplication can hide a near-duplicate by removing the lines it shares. The remaining
documents are therefore compared on both their current text and their original text in `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    bpe,
    decontamination,
    line_dedup,
    near_duplicates,
    queries,
    toxicity,
)
from tickloom.llm.frames import read_corpus_table, store, text_or_empty
from tickloom.llm.transducers import Vocabulary


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, drop documents this leaves empty, and recompute `n_chars`."""
    cleaned = line_dedup.remove_repeated_chunks(docs, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per group of exact or near-duplicates, by current or original text."""
    original_docs = read_corpus_table(spark, sf_dir, "documents")
    return near_duplicates.drop_near_duplicates(docs, uncut=original_docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, decoded `text`, and whether it matches the input text."""
    vocabulary = Vocabulary.from_file(
        queries.tokenizer_path(queries.ENCODING_TOKENIZER)
    )
    encoded = bpe.encode(docs.select("doc_id", "text"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.col("decoded").alias("text"),
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty("text")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
