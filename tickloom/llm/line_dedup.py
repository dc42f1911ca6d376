"""Line deduplication using content-defined chunking.

Texts are split on newlines. A rolling hash combines the hashes of each pair of adjacent lines, and
chunk boundaries are placed at its local minima. Boundaries therefore depend only on nearby lines,
so a passage is chunked the same way in every document, regardless of what precedes it.

A short passage, or the edge of a long one, shares its chunks with the surrounding lines. To catch
these, the shortest passages starting and ending at each line are also compared.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import bind, join_lookup, store, text_or_empty, with_computed


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for how texts are chunked and which chunks are eligible for removal.

    A chunk has at least `min_lines` lines, and about `2 * min_lines - 1` on average. Chunks with
    fewer than `min_lines` non-blank lines or `min_chars` characters are not removed on their own.
    A passage is one or more consecutive whole lines with more than `passage_words` words that does
    not start or end with a blank line. Passages are removable regardless of chunk boundaries.
    """

    min_lines: int = 2
    min_chars: int = 32
    passage_words: int = 50

    def __post_init__(self):
        if self.min_lines < 2:
            raise ValueError("a chunk has at least two lines")

    def spans(self, lines: Column) -> Column:
        """Return the distinct chunk and passage spans of `lines` as (0-based `start`, `n_lines`)."""
        return _distinct_spans(F.concat(self.chunks(lines), self.passages(lines)))

    def chunks(self, lines: Column) -> Column:
        """Return the non-overlapping spans of the removable content-defined chunks."""

        def is_removable(span: Column) -> Column:
            non_blank_lines = F.filter(
                _span_lines(lines, span), lambda line: line.rlike(r"\S")
            )
            has_min_chars = F.length(_span_text(lines, span)) >= self.min_chars
            return (F.size(non_blank_lines) >= self.min_lines) & has_min_chars

        def boundaries_to_spans(boundaries: Column) -> Column:
            return F.transform(
                boundaries,
                lambda start, i: _make_span(start, F.get(boundaries, i + 1) - start),
            )

        chunks = F.filter(
            bind(self._cuts(lines), boundaries_to_spans),
            lambda span: span["n_lines"] > 0,
        )
        return F.filter(chunks, is_removable)

    def passages(self, lines: Column) -> Column:
        """Return short, overlapping passage spans. Any passage is covered by the spans it contains.

        Every line of a passage starts or ends a minimal passage inside it, or falls within the
        first one. The only exception is blank lines after a single-line passage, so an extra span
        extends across those.
        """
        min_words = self.passage_words + 1

        def repeat_index_per_word(line: Column, line_index: Column) -> Column:
            # Spans cover whole lines, so capping a line's word count at `min_words` does not change them.
            n_words = F.regexp_count(line, F.lit(r"\S+"))
            return F.array_repeat(line_index, F.least(n_words, F.lit(min_words)))

        def find_minimal_spans(word_to_line: Column) -> Column:
            def is_line_boundary(word_index: Column) -> Column:
                return ~F.get(word_to_line, word_index).eqNullSafe(
                    F.get(word_to_line, word_index - 1)
                )

            def make_spans_from(word_index: Column) -> Column:
                first_line, last_line, next_line = (
                    F.get(word_to_line, word_index + n)
                    for n in (0, min_words - 1, min_words)
                )
                extended_end = F.when(
                    (first_line == last_line) & (next_line > last_line + 1), next_line
                ).otherwise(last_line)
                return F.array(
                    *(
                        _make_span(first_line, end - first_line + 1)
                        for end in (last_line, extended_end)
                    )
                )

            start_indices = F.filter(
                F.sequence(F.lit(0), F.size(word_to_line)),
                lambda word_index: (
                    is_line_boundary(word_index)
                    | is_line_boundary(word_index + min_words)
                )
                & (word_index + min_words <= F.size(word_to_line)),
            )
            return F.flatten(F.transform(start_indices, make_spans_from))

        return bind(
            F.flatten(F.transform(lines, repeat_index_per_word)), find_minimal_spans
        )

    def _cuts(self, lines: Column) -> Column:
        """Return the chunk boundaries: each chunk's first line index, then the total line count."""
        neighbor_offsets = [
            offset for offset in range(1 - self.min_lines, self.min_lines) if offset
        ]

        def compute_rolling_hashes(line_hashes: Column) -> Column:
            return F.transform(
                line_hashes,
                lambda line_hash, i: _rotate_left(F.get(line_hashes, i - 1)).bitwiseXOR(
                    line_hash
                ),
            )

        def find_local_minima(hashes: Column) -> Column:
            return F.filter(
                F.sequence(F.lit(0), F.size(hashes)),
                lambda i: i.between(self.min_lines, F.size(hashes) - self.min_lines)
                & (
                    F.get(hashes, i)
                    < F.least(
                        *(F.get(hashes, i + offset) for offset in neighbor_offsets)
                    )
                ),
            )

        inner_boundaries = bind(
            bind(
                F.transform(lines, lambda line: F.xxhash64(line)),
                compute_rolling_hashes,
            ),
            find_local_minima,
        )
        return F.concat(F.array(F.lit(0)), inner_boundaries, F.array(F.size(lines)))


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    report: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove duplicate chunks and passages from the `text` of `docs`, keeping the first occurrence.

    Occurrences are ordered by `doc_id`, then by position in the document. Hashes only identify
    candidates; a chunk is removed if its bytes equal the earlier one's. A duplicate passage is
    removed in full regardless of the surrounding lines, even if it overlaps its earlier occurrence.

    `report` names a column to add or replace with the number of lines removed from each row.
    If `drop_emptied` is set, rows reduced to only blank lines are dropped. All other columns pass
    through. Null and empty texts are unchanged, null ids sort first, and rows with the same id and
    text are treated as one document rather than as duplicates of each other.

    Only chunk hashes and the bytes of candidate duplicates are grouped. Map-side aggregation
    reduces very frequent chunks first, so their occurrences never end up in a single task.
    """
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    lines = F.col("lines")
    split_lines = F.split(text_or_empty("text"), "\n")
    texts_df = docs.select(doc_key, "text")
    position = F.struct("doc", F.col("span.start"))

    span_hashes = F.transform(
        chunking.spans(lines),
        lambda span: F.struct(
            span.alias("span"), F.xxhash64(_span_lines(lines, span)).alias("hash")
        ),
    )
    hashes_df = store(
        with_computed(texts_df, lines=split_lines).select("doc", F.inline(span_hashes))
    )
    duplicate_hashes_df = (
        hashes_df.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates_df = _group_spans_by_doc(
        join_lookup(hashes_df, duplicate_hashes_df, ["hash"])
    )

    chunks_df = store(
        with_computed(texts_df.join(candidates_df, "doc"), lines=split_lines)
        .withColumn("span", F.explode("spans"))
        .select(
            "doc",
            "span",
            _span_text(lines, F.col("span")).cast("binary").alias("bytes"),
        )
    )
    originals_df = chunks_df.groupBy("bytes").agg(F.min(position).alias("original"))
    duplicates_df = join_lookup(chunks_df, originals_df, ["bytes"]).filter(
        position != F.col("original")
    )

    joined_df = docs.select(doc_key, F.struct("*").alias("row")).join(
        _group_spans_by_doc(duplicates_df), "doc", "left"
    )
    removed_indices = F.flatten(
        F.transform(
            "spans", lambda s: F.sequence(s["start"], s["start"] + s["n_lines"] - 1)
        )
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda line_index: lines[line_index]), "\n"
    )
    cleaned_df = with_computed(
        with_computed(
            joined_df.withColumn("text", F.col("row.text")), lines=split_lines
        ),
        text=F.when(F.col("spans").isNull(), F.col("text")).otherwise(
            deduplicated_text
        ),
    )
    if drop_emptied:
        cleaned_df = cleaned_df.filter(
            F.col("spans").isNull() | F.col("text").rlike(r"\S")
        )
    row = F.col("row").withField("text", F.col("text"))
    if report:
        row = row.withField(
            report,
            F.coalesce(F.array_size(F.array_distinct(removed_indices)), F.lit(0)),
        )
    return cleaned_df.select(row.alias("row")).select("row.*")


def _group_spans_by_doc(chunks_df: DataFrame) -> DataFrame:
    """Collect spans per document. The result scales with the corpus, so it is never broadcast."""
    return store(
        chunks_df.groupBy("doc").agg(F.collect_set("span").alias("spans"))
    ).hint("merge")


def _make_span(start: Column, n_lines: Column) -> Column:
    return F.struct(start.alias("start"), n_lines.alias("n_lines"))


def _distinct_spans(spans: Column) -> Column:
    """Deduplicate spans as packed longs, since Spark hashes numbers but compares structs pairwise."""
    packed_spans = F.transform(
        spans, lambda s: F.shiftleft(s["start"].cast("long"), 32) + s["n_lines"]
    )
    return F.transform(
        F.array_distinct(packed_spans),
        lambda packed: _make_span(
            F.shiftright(packed, 32).cast("int"), (packed % (1 << 32)).cast("int")
        ),
    )


def _span_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["start"] + 1, span["n_lines"])


def _span_text(lines: Column, span: Column) -> Column:
    return F.array_join(_span_lines(lines, span), "\n")


def _rotate_left(value: Column) -> Column:
    return F.shiftleft(value, 1).bitwiseOR(F.shiftrightunsigned(value, 63))
