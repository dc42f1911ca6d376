"""Exact BM25 search over an inverted index that is sharded by document.

Each shard holds the posting lists of a few thousand documents and is built within their input
partition, so postings are never shuffled and even frequent terms have short lists. Queries are
broadcast to the shards in bounded batches. Scores are integers, so summation order is irrelevant.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import join_lookup, slice_by_size, store, text_or_empty
from tickloom.llm.ragged import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tickloom.llm.range_maxima import (
    MAX_DOCUMENTS,
    TopKResults,
    PostingLists,
    search_shard,
)
from tickloom.llm.waves import scan_with_broadcast_batches
from tickloom.sources.scratch import create_scratch_folder

# For each term, `postings` packs `df` shard-local document indices and `tf` their term frequencies.
SHARDS_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<string>, df array<long>, "
    "postings binary, tf binary"
)
_PLACE, _TF = np.dtype("<u2"), np.dtype("<u4")
_SHARD_BYTES = 1 << 23
# Total postings budget for the queries in one shard search. Bounds the number of open intervals.
_SEARCH_POSTINGS = 1 << 19
# Terms consist of ASCII alphanumerics and any non-ASCII characters. Only A-Z are lowercased.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: saturation k1 in tenths and length normalization b in hundredths."""

    k1_tenths: int = 8
    b_hundredths: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError("k1 cannot be negative, and b must be from 0 to 1")

    def weight(self, documents: int, doc_freq: Column) -> Column:
        """Return a term's non-negative inverse document frequency, in thousandths."""
        return F.floor(1000 * F.ln((2.0 * documents + 2) / (2 * doc_freq + 1)))

    def norms(self, lengths: np.ndarray, documents: int, n_terms: int) -> np.ndarray:
        """Return each document's length relative to the mean, damped by b, in hundredths."""
        b = self.b_hundredths
        return np.array(
            [100 - b + b * n * documents // n_terms for n in lengths.tolist()], np.int64
        )

    def impacts(self, tf: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency (at most 1), in millionths."""
        return 10**9 * tf // (1000 * tf + self.k1_tenths * norms)


@dataclass(frozen=True)
class LexicalIndex:
    """Persisted `shards`, with the number of non-empty `documents` and their total `terms` count."""

    shards: DataFrame
    documents: int
    terms: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        """Load the index that `add_documents` wrote to `path`."""
        shards = spark.read.schema(SHARDS_SCHEMA).parquet(path)
        lengths_df = shards.select(F.explode("lengths").alias("n"))
        return cls(
            shards, *lengths_df.agg(F.count("n"), F.zeroifnull(F.sum("n"))).first()
        )


def add_documents(docs: DataFrame, path: str | None = None) -> LexicalIndex:
    """Index the full `text` of each row, appending to the index at `path` or to a temporary one.

    Shards store only raw counts, so the index can grow without a rebuild. Null texts have no terms,
    and rows with a null `doc_id` are skipped. Duplicate rows are counted and returned separately.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    path = path or create_scratch_folder(spark, "lexical-index")
    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    shards = texts_df.filter(F.isnotnull("doc_id")).mapInArrow(
        _index_partition, SHARDS_SCHEMA
    )
    shards.write.mode("append").parquet(path, compression="zstd")
    return LexicalIndex.load(spark, path)


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    key: str = "item_id",
    bm25: Bm25 = Bm25(),
) -> DataFrame:
    """Return the top k matches for each query's `text` as `key`, `rank`, `doc_id` and `score`.

    Only positive scores are returned, with ties broken by ascending `doc_id`. A term repeated in a
    query counts once per occurrence. Null or empty texts match nothing. Each row is a separate
    query, even if its key is null or duplicated. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_id = F.monotonically_increasing_id().alias("query")
    key_struct = F.struct(key).alias("own")
    terms = F.arrow_udf(split_terms, "array<string>")(text_or_empty("text"))
    tokenized_df = store(queries.select(query_id, key_struct, terms.alias("terms")))
    scan_func = partial(_search_partition, index.documents, index.terms, k, bm25)
    weighted_df = _with_term_weights(tokenized_df, index, bm25)
    candidates_df = scan_with_broadcast_batches(
        index.shards, weighted_df, scan_func, "query long, doc_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    )
    top_k_df = candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k_df.join(tokenized_df, "query").select(
        "own.*", "rank", "doc_id", "score"
    )


def split_terms(texts: pa.Array) -> pa.Array:
    """Split each text into terms, preserving order and duplicates."""
    data, offsets = flatten_bytes(texts)
    normalized = to_binary_array(
        offsets, data.tobytes().translate(_TERM_TRANSLATION_TABLE)
    ).view(pa.string())
    tokens = pc.ascii_split_whitespace(normalized)
    is_term = pc.binary_length(tokens.values).to_numpy() > 0
    return to_list_array(
        lengths_to_offsets(is_term)[tokens.offsets.to_numpy()],
        tokens.values.filter(is_term),
    )


def _with_term_weights(
    tokenized_df: DataFrame, index: LexicalIndex, bm25: Bm25
) -> DataFrame:
    """Return each `query` with its distinct positive-weight `terms` and their summed weights."""
    query_terms_df = tokenized_df.select("query", F.explode("terms").alias("term"))
    shard_terms_df = index.shards.select(
        F.inline(F.arrays_zip(F.col("terms").alias("term"), "df"))
    )
    weight = bm25.weight(index.documents, F.sum("df")).alias("weight")
    weights_df = (
        shard_terms_df.groupBy("term")
        .agg(weight)
        .join(query_terms_df, "term", "left_semi")
    )
    return (
        join_lookup(query_terms_df, weights_df.filter(F.col("weight") > 0), ["term"])
        .groupBy("query", "term")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("query")
        .agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    )


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_ids, terms, buffered_bytes = [], [], 0
    for batch in batches:
        for start in range(0, len(batch), MAX_DOCUMENTS // 4):
            rows = batch.slice(start, MAX_DOCUMENTS // 4)
            for texts in slice_by_size(rows["text"], _SHARD_BYTES // 4):
                if (
                    buffered_bytes >= _SHARD_BYTES
                    or sum(map(len, doc_ids)) + len(texts) > MAX_DOCUMENTS
                ):
                    yield _build_shard(np.concatenate(doc_ids), pa.concat_arrays(terms))
                    doc_ids, terms, buffered_bytes = [], [], 0
                doc_ids.append(rows["doc_id"][: len(texts)].to_numpy())
                terms.append(split_terms(texts))
                rows = rows[len(texts) :]
                buffered_bytes = buffered_bytes + texts.nbytes
    if doc_ids:
        yield _build_shard(np.concatenate(doc_ids), pa.concat_arrays(terms))


def _build_shard(doc_ids: np.ndarray, terms: pa.ListArray) -> pa.RecordBatch:
    """Build a shard from the documents that have at least one term, sorted by id."""
    lengths = pc.list_value_length(terms).to_numpy().astype(np.int64)
    order = np.argsort(doc_ids, kind="stable")
    order = order[lengths[order] > 0]
    doc_indices = np.zeros(len(doc_ids), np.int64)
    doc_indices[order] = np.arange(len(order))
    encoded_terms = terms.flatten().dictionary_encode()
    keys = encoded_terms.indices.to_numpy().astype(
        np.int64
    ) * MAX_DOCUMENTS + np.repeat(doc_indices, lengths)
    keys, tf = np.unique(keys, return_counts=True)
    list_fields = (
        doc_ids[order],
        lengths[order],
        encoded_terms.dictionary,
        np.bincount(keys // MAX_DOCUMENTS),
    )
    binary_fields = (keys % MAX_DOCUMENTS).astype(_PLACE), tf.astype(_TF)
    columns = [to_list_array([0, len(values)], values) for values in list_fields]
    columns += [to_binary_array([0, values.nbytes], values) for values in binary_fields]
    return pa.record_batch(
        columns, ["doc_ids", "lengths", "terms", "df", "postings", "tf"]
    )


def _search_partition(
    documents: int,
    n_terms: int,
    k: int,
    bm25: Bm25,
    wave: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k in this partition, using earlier shards' results to prune later ones."""
    query_terms = wave["terms"].combine_chunks()
    query_indices = parent_indices(query_terms.offsets.to_numpy())
    entries = query_terms.flatten()
    encoded_terms = entries.field("term").dictionary_encode()
    weights = entries.field("weight").to_numpy()
    top_k = TopKResults(len(wave), k)
    for shard in (shard for batch in batches for shard in batch.to_struct_array()):
        doc_ids, lengths, doc_freqs = (
            shard[name].values.to_numpy() for name in ("doc_ids", "lengths", "df")
        )
        query_term_ids = (
            pc.index_in(shard["terms"].values, encoded_terms.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        matched_terms = np.flatnonzero(query_term_ids >= 0)
        matched_terms = matched_terms[np.argsort(-doc_freqs[matched_terms])]
        posting_indices = concat_ranges(
            lengths_to_offsets(doc_freqs)[matched_terms], doc_freqs[matched_terms]
        )
        doc_indices = np.frombuffer(shard["postings"].as_buffer(), _PLACE)[
            posting_indices
        ]
        tf = np.frombuffer(shard["tf"].as_buffer(), _TF)[posting_indices].astype(
            np.int64
        )
        impacts = bm25.impacts(tf, bm25.norms(lengths, documents, n_terms)[doc_indices])
        posting_lists = PostingLists(
            lengths_to_offsets(doc_freqs[matched_terms]), doc_indices, impacts
        )

        term_to_list = np.full(len(encoded_terms.dictionary), -1)
        term_to_list[query_term_ids[matched_terms]] = np.arange(len(matched_terms))
        list_indices = term_to_list[encoded_terms.indices.to_numpy()]
        matched_entries = np.flatnonzero(list_indices >= 0)
        postings_per_query = np.bincount(
            query_indices[matched_entries],
            doc_freqs[matched_terms][list_indices[matched_entries]],
        )
        chunk_ids = (np.cumsum(postings_per_query) // _SEARCH_POSTINGS)[
            query_indices[matched_entries]
        ]
        for chunk in np.split(matched_entries, np.flatnonzero(np.diff(chunk_ids)) + 1):
            search_shard(
                posting_lists,
                doc_ids,
                top_k,
                query_indices[chunk],
                list_indices[chunk],
                weights[chunk],
            )
    is_hit = top_k.scores > 0
    query_ids = wave["query"].to_numpy()[np.nonzero(is_hit)[0]]
    columns = [query_ids, top_k.ids[is_hit], top_k.scores[is_hit]]
    yield pa.record_batch(columns, ["query", "doc_id", "score"])
