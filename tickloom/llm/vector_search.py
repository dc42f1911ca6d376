"""Exact two-phase top-k inner product search over vector-approximation files (VA-files).

1. Filter: queries are broadcast to the VA-files in bounded batches. Scanning the quantised cells,
   an eighth of the vectors' size, bounds every score and leaves a few candidates per query.
2. Rerank: exact vectors, which are stored separately, are read for the k candidates with the best
   bounds, and then only for those whose upper bound can still beat the kth exact score.

Queries never shuffle the index, so shuffle volume grows linearly with the data.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickloom.llm.approximations import ApproximationFile, BoundScan
from tickloom.llm.frames import slice_by_size, store
from tickloom.llm.screens import bloom_filtered_join
from tickloom.llm.waves import scan_with_broadcast_batches

_APPROXIMATION_FILE_SCHEMA = "ids binary, cells binary, centres binary, errors binary"
_APPROXIMATION_FILE_DTYPES = (np.int64, np.uint8, np.float64, np.float64)
_CANDIDATES_SCHEMA = "query_id long, first_id long, low double, high double"
# A greater rank key is a better result: higher score first, then smaller id.
_RANK_KEY_TYPE = "struct<score: double, earliness: long>"
# An inner product is bounded by the larger squared norm, so these limits prevent overflow.
_MAX_SQUARED_NORM = {"long": 9.2e18, "double": 1e300}


class VectorIndex(NamedTuple):
    """Three materialised tables. Duplicate vectors are indexed once, by smallest id (`first_id`).

    `files` holds one VA-file per block of distinct vectors, `vectors` holds their exact values and
    `digest`, and `members` maps every `vec_id` to its digest.
    """

    files: DataFrame
    vectors: DataFrame
    members: DataFrame


def build_index(
    vectors: DataFrame, bits: int = 8, block_values: int = 1 << 19
) -> VectorIndex:
    """Index all rows of `vec_id` and `embedding`, in blocks of about `block_values` components.

    Rows with a null id, a null vector or a null or non-finite component are dropped, as are vectors
    whose squared norm would overflow (above 9.2e18 for integers). Rows are deduplicated, and an id
    with several vectors can be returned once per vector.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number has 1 to 8 bits")

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _iter_blocks(batches, block_values):
            file = ApproximationFile.build(ids, matrix, bits)
            yield pa.record_batch(
                [[array.tobytes()] for array in file], list(file._fields)
            )

    digest = F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
    valid_df = _filter_valid_vectors(vectors).withColumn("digest", digest)
    distinct_df = store(
        valid_df.groupBy("digest", "embedding").agg(F.min("vec_id").alias("first_id"))
    )
    files = distinct_df.select("first_id", "embedding").mapInArrow(
        build_files, _APPROXIMATION_FILE_SCHEMA
    )
    return VectorIndex(
        store(files), distinct_df, store(valid_df.select("digest", "vec_id").distinct())
    )


def top_k(
    index: VectorIndex, queries: DataFrame, k: int, exclude_own_id: bool = True
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, `vec_id`, `score`.

    `queries` has the same columns, component type and validity rules as the indexed vectors, and is
    deduplicated by id. Integer vectors have exact integer scores. Ties go to the smaller id,
    shorter vectors are zero-padded, and an empty index or query table returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    fetch_k = k + exclude_own_id
    query_vector = F.min("embedding").alias("query")
    query_df = store(
        _filter_valid_vectors(queries)
        .groupBy(F.col("vec_id").alias("query_id"))
        .agg(query_vector)
    )
    candidates = scan_with_broadcast_batches(
        index.files, query_df, partial(_scan_cells, fetch_k), _CANDIDATES_SCHEMA
    )
    top_vectors = _rerank_candidates(candidates, index.vectors, query_df, fetch_k)

    # However many duplicates a vector has, only its smallest ids can appear in the results.
    members = _top_n_per_group(index.members, fetch_k, "digest", "vec_id").drop("rank")
    matches = top_vectors.select("query_id", "digest", "score").join(
        store(members), "digest"
    )
    if exclude_own_id:
        matches = matches.filter(F.col("query_id") != F.col("vec_id"))
    ranked = _top_n_per_group(matches, k, "query_id", F.desc("score"), "vec_id")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _scan_cells(
    k: int, wave: pa.Table, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scan = BoundScan(_as_matrix(wave["query"].combine_chunks()), k)
    for row in (row for batch in files for row in batch.to_pylist()):
        ids, cells, centres, errors = map(
            np.frombuffer, row.values(), _APPROXIMATION_FILE_DTYPES
        )
        cells = cells.reshape(len(ids), -1)
        scan.read(
            ApproximationFile(ids, cells, centres.reshape(-1, cells.shape[1]), errors)
        )
    query_indices, *candidate_columns = scan.found
    names = ["query_id", "first_id", "low", "high"]
    yield pa.record_batch(
        [wave["query_id"].to_numpy()[query_indices], *candidate_columns], names
    )


def _rerank_candidates(
    candidates: DataFrame, vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Return each query's top k distinct vectors with their `digest` and exact `score`."""
    zero = F.lit(0).cast(_component_type(vectors))
    products = F.zip_with("query", "embedding", lambda a, b: F.coalesce(a * b, zero))
    score = F.aggregate(products, zero, lambda acc, x: acc + x).alias("score")

    def score_pairs(pairs: DataFrame) -> DataFrame:
        with_vectors = bloom_filtered_join(
            vectors, pairs.select("query_id", "first_id"), "first_id"
        )
        return with_vectors.join(queries, "query_id").select(
            "query_id", "first_id", "digest", score
        )

    def rank_key(score_col: str) -> Column:
        return F.struct(
            F.col(score_col).cast("double"), F.bitwise_not("first_id")
        ).cast(_RANK_KEY_TYPE)

    query_window = Window.partitionBy("query_id")
    is_first_pass = F.col("turn") <= k
    upper_bound_rank = F.row_number().over(
        query_window.orderBy(F.desc("high"), "first_id")
    )
    kth_lower_bound = F.nth_value(rank_key("low"), k).over(
        query_window.orderBy(F.desc("low"), "first_id")
    )
    shortlist = store(
        candidates.withColumns({"turn": upper_bound_rank, "certain": kth_lower_bound})
        .filter(F.isnull("certain") | (rank_key("high") >= F.col("certain")))
        .drop("certain")
    )
    first_pass = store(score_pairs(shortlist.filter(is_first_pass)))
    kth_scores = first_pass.groupBy("query_id").agg(
        F.min(rank_key("score")).alias("kth")
    )
    remaining = (
        shortlist.filter(~is_first_pass)
        .join(kth_scores, "query_id")
        .filter(rank_key("high") > F.col("kth"))
    )
    return _top_n_per_group(
        first_pass.union(score_pairs(store(remaining))),
        k,
        "query_id",
        F.desc("score"),
        "first_id",
    )


def _top_n_per_group(
    df: DataFrame, n: int, group_col: str, *order_by: Column | str
) -> DataFrame:
    """Return each group's top `n` rows with a `rank`. Spark also applies the limit pre-shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def _component_type(vectors: DataFrame) -> str:
    is_integer = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    return "long" if is_integer else "double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    dtype = _component_type(vectors)
    components = F.col("embedding").cast("array<double>")
    # The norm check also rejects vectors with a null, NaN or infinite component.
    squared_norm = F.aggregate(components, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = vectors.filter(
        F.isnotnull("vec_id") & (squared_norm <= _MAX_SQUARED_NORM[dtype])
    )
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{dtype}>")
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_values: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        ids = batch["first_id"].to_numpy()
        for embeddings in slice_by_size(batch["embedding"], block_values):
            yield ids[: len(embeddings)], _as_matrix(embeddings)
            ids = ids[len(embeddings) :]


def _as_matrix(embeddings: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
