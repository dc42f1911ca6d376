"""Predefined corpus queries, each applying one operator to a whole table in a data directory."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    bpe,
    decontamination,
    html_extraction,
    lexical_search,
    line_dedup,
    near_duplicates,
    packing,
    token_alignment,
    token_counts,
    toxicity,
    url_filter,
    vector_search,
)
from tickloom.llm.encoders import TokenizerFile
from tickloom.llm.frames import read_corpus_table
from tickloom.llm.transducers import TOKEN_ID, Vocabulary
from tickloom.sources.scratch import create_scratch_folder

ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 0
SEARCH_RESULTS = 10
VECTOR_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
NEIGHBOURS = 20
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_file(tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs_df, vocabulary, packed=True), vocabulary).select(
        "doc_id",
        (F.length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_path: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length.

    Without a `cache_path`, the cache starts empty and lasts for the lifetime of the application.
    """
    path = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        token_counts.TokenCounter.from_file(path),
        cache_path or create_scratch_folder(spark, "token-counts"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and markup."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    extracted_df = html_extraction.extract_main_text(
        pages_df, html_extraction.fit_weakly_supervised(pages_df)
    )
    return extracted_df.drop("html").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantized inner product."""

    def quantize(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(VECTOR_SCALE * x))

    quantized = F.transform(F.col("embedding").cast("array<double>"), quantize).alias(
        "embedding"
    )
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized
    )
    queries_df = vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return vector_search.top_k(
        vector_search.build_index(vectors_df), queries_df, NEIGHBOURS
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the third of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents that are not held out."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return toxicity.fit_toxicity_model(docs_df, labels_df.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted without held-out labels."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model = toxicity_model(spark, data_dir)
    held_out = F.coalesce(is_held_out(), F.lit(False)).alias("held_out")
    scored_df = docs_df.select("doc_id", held_out, model.score("text").alias("score"))
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, and by which one."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs_df, benchmark_df)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen chunks of lines from each document's text."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_chunks(docs_df, report="n_removed_lines")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back on similarity to rule-matched URLs."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages_df, URL_RULES).drop("url")


def aligned_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' output for each document and score the alignment links by frequency."""
    paths = (
        tokenizer_path(name, tokenizer_dir)
        for name in (ENCODING_TOKENIZER, PIECE_TOKENIZER)
    )
    tokenizer_a, tokenizer_b = (
        TokenizerFile.read(path, plain_specials=True) for path in paths
    )
    docs_df = read_corpus_table(spark, data_dir, "documents")
    aligned_df = token_alignment.align(
        docs_df, tokenizer_a, tokenizer_b, ["groups", "links"]
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored_df = token_alignment.score_links(aligned_df.withColumn("groups", digest))
    metric_columns = (*token_alignment.COUNT_COLUMNS, "n_best", "count_sum")
    return scored_df.select(
        "doc_id", *metric_columns, F.col("groups").alias("groups_sha256")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return the position of each document piece."""
    tokenizer = TokenizerFile.read(tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pieces_df = packing.split_into_pieces(
        docs_df, tokenizer, END_OF_DOCUMENT, CONTEXT_TOKENS
    )
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.pack_pieces(checksums_df, packing.PackingConfig(CONTEXT_TOKENS))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item by lexical search."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return lexical_search.search(
        lexical_search.add_documents(docs_df), benchmark_df, SEARCH_RESULTS
    )
