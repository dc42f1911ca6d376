"""Token alignment between two tokenizers, for cross-tokenizer model distillation.

Both tokenizers encode the text with a leading space. Byte offsets where both end a token split the
sequences into *groups*, and any two tokens with overlapping byte ranges are *linked*. Link counts
over a corpus show which tokens of tokenizer A correspond to each token of tokenizer B.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.encoders import Encoder, TokenizerFile, prepend_space
from tickloom.llm.frames import rebatch_by_size, slice_by_size, store, text_or_empty
from tickloom.llm.galloping import Alignment, TokenBatch
from tickloom.llm.ragged import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
)
from tickloom.llm.segments import Segments
from tickloom.llm.waves import scan_with_broadcast_batches
from tickloom.llm.workers import worker_cache

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
OUTPUT_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_group_sizes": "array<int>",
    "b_group_sizes": "array<int>",
    "groups": "string",
    "links": "array<long>",
}

# Large input batches maximize word deduplication; results are returned to Spark in small chunks.
_BATCH_BYTES, _RESULT_BYTES = 1 << 22, 1 << 18
_DELIMITERS = ",|;"


def align(
    docs_df: DataFrame,
    a: TokenizerFile,
    b: TokenizerFile,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Align each row's full `text`, returning `doc_id`, `COUNT_COLUMNS` and the chosen `outputs`.

    `groups` serializes the token ids, as in `a1,a2|b1;a3|b2,b3`. `links` packs the ids of each link
    as `a << 32 | b`, in text order. A text that is null, empty or does not round-trip through both
    tokenizers gets zero counts and empty outputs. Rows are aligned independently and without a
    shuffle, so null and duplicate ids pass through. Other columns are ignored.
    """
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} {OUTPUT_TYPES[name]}" for name in outputs
    ]

    @F.arrow_udf(", ".join(fields))
    def align_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_size(batches, _BATCH_BYTES):
            yield from _align_batch(texts, a.encoder(), b.encoder(), outputs)

    return docs_df.select(
        "doc_id", F.inline(F.array(align_texts(text_or_empty("text"))))
    )


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Count `links` per (`a_id`, `b_id`) pair, flagging the top pairs per `b_id` as `is_best`.

    Pairs are aggregated map-side, so even a frequent pair shuffles only one row per task.
    """
    pair = F.col("pair")
    counts = aligned_df.select(F.explode("links").alias("pair")).groupBy(pair).count()
    return counts.select(
        F.shiftright(pair, 32).cast("int").alias("a_id"),
        pair.bitwiseAND(2**32 - 1).cast("int").alias("b_id"),
        F.col("count").alias("links"),
    ).withColumn(
        "is_best", F.col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )


def score_links(aligned_df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Replace `links` with `n_best` (number of `is_best` links) and `count_sum` (sum of counts).

    `counts` defaults to the `link_counts` of the input; pairs missing from it count as 0. The links
    are materialized once and never shuffled, as the counts are broadcast in size-bounded batches.
    """
    passthrough_columns = aligned_df.drop("links", "n_best", "count_sum").columns
    passthrough = F.struct(*(f"`{name}`" for name in passthrough_columns)).alias("own")
    rows_df = store(
        aligned_df.select(
            F.monotonically_increasing_id().alias("row"), passthrough, "links"
        )
    )
    counts = link_counts(rows_df) if counts is None else counts
    schema = "row long, n_best long, count_sum long"
    partial_df = scan_with_broadcast_batches(
        rows_df.select("row", "links"), counts, _sum_link_counts, schema
    )
    totals_df = partial_df.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in partial_df.columns[1:])
    )
    scores = (F.zeroifnull(name).alias(name) for name in partial_df.columns[1:])
    return (
        rows_df.drop("links")
        .join(totals_df.hint("merge"), "row", "left")
        .select("own.*", *scores)
    )


class _SegmentOutputs:
    """The `OUTPUT_TYPES` columns per distinct segment; `links` and `groups` are computed lazily."""

    def __init__(self, alignment: Alignment):
        self._alignment = alignment
        self.a_ids = to_list_array(alignment.a.offsets, alignment.a.ids)
        self.b_ids = to_list_array(alignment.b.offsets, alignment.b.ids)
        offsets = lengths_to_offsets(alignment.group_counts())
        sizes = (to_list_array(offsets, side) for side in alignment.group_sizes())
        self.a_group_sizes, self.b_group_sizes = sizes

    @cached_property
    def links(self) -> pa.Array:
        alignment = self._alignment
        pairs = (
            alignment.a.ids[alignment.a_links].astype(np.int64) << 32
            | alignment.b.ids[alignment.b_links]
        )
        return to_list_array(alignment.link_offsets, pairs)

    @cached_property
    def groups(self) -> pa.Array:
        alignment = self._alignment
        a_codes = (
            alignment.a.ids * len(_DELIMITERS)
            + _DELIMITERS.index("|") * alignment.a_closes
        )
        b_codes = (
            alignment.b.ids * len(_DELIMITERS)
            + _DELIMITERS.index(";") * alignment.b_closes
        )
        codes = alignment.interleaved(a_codes, b_codes)
        max_id = max(alignment.a.ids.max(initial=0), alignment.b.ids.max(initial=0))
        return _decode_ids(codes, _ids_with_signs(int(max_id).bit_length())).view(
            pa.string()
        )


def _align_batch(
    texts: pa.Array, a: Encoder, b: Encoder, outputs: Sequence[str]
) -> Iterator[pa.StructArray]:
    """Align each distinct segment only once, since both tokenizers split at segment boundaries."""
    segments = Segments.cut(prepend_space(texts), a.wordwise and b.wordwise)
    encodings = [
        (encoder.encode_segments(segments.distinct), encoder.token_bytes)
        for encoder in (a, b)
    ]
    round_trips = (
        pc.equal(_decode_ids(*encoding), segments.distinct.view(pa.binary()))
        for encoding in encodings
    )
    is_valid = pc.and_(*round_trips).to_numpy(zero_copy_only=False)
    segments = segments.only(is_valid)
    alignment = Alignment.of(
        *(_build_tokens(ids.filter(is_valid), vocab) for ids, vocab in encodings)
    )

    segment_outputs = _SegmentOutputs(alignment)
    segment_counts = [np.diff(alignment.a.offsets), np.diff(alignment.b.offsets)]
    segment_counts += [alignment.group_counts(), np.diff(alignment.link_offsets)]
    for chunk in segments.split(map(len, slice_by_size(texts, _RESULT_BYTES))):
        columns = {
            name: chunk.total(counts)
            for name, counts in zip(COUNT_COLUMNS, segment_counts)
        }
        columns |= {
            name: chunk.chain(getattr(segment_outputs, name)) for name in outputs
        }
        if "groups" in columns:
            columns["groups"] = pc.ascii_rtrim(columns["groups"], ";")
        yield pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _build_tokens(ids: pa.ListArray, token_bytes: pa.Array) -> TokenBatch:
    flat_ids = ids.values.to_numpy()
    byte_lengths = pc.binary_length(token_bytes).to_numpy()
    return TokenBatch(
        flat_ids,
        np.cumsum(byte_lengths[flat_ids]),
        ids.offsets.to_numpy().astype(np.int64),
    )


def _decode_ids(ids: pa.ListArray, lookup_table: pa.Array) -> pa.Array:
    """Decode each list of ids by concatenating its entries from the lookup table."""
    data, offsets = flatten_bytes(lookup_table.take(ids.values))
    return to_binary_array(offsets[ids.offsets.to_numpy()], data)


@worker_cache(1)
def _ids_with_signs(bits: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(2**bits)
            for delimiter in _DELIMITERS
        ]
    )


def _sum_link_counts(
    counts: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs = counts["a_id"].to_numpy().astype(np.int64) << 32 | counts["b_id"].to_numpy()
    # Pairs missing from this broadcast batch map to index -1, which holds the appended zero.
    is_best, links = (
        np.append(counts[name].to_numpy(), 0) for name in ("is_best", "links")
    )
    index = pd.Index(pairs)
    for batch in batches:
        positions = index.get_indexer(batch["links"].flatten().to_numpy())
        offsets = lengths_to_offsets(
            pc.list_value_length(batch["links"]).fill_null(0).to_numpy()
        )
        n_best, count_sum = (
            np.diff(lengths_to_offsets(values[positions])[offsets])
            for values in (is_best, links)
        )
        yield pa.record_batch(
            {"row": batch["row"], "n_best": n_best, "count_sum": count_sum}
        )
