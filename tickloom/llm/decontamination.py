"""Benchmark decontamination using SimHash fingerprints of item-sized windows.

1. Fingerprinting a window for every word position and item size is too expensive, so the corpus
   is first matched against the benchmark's word n-grams, with a Bloom filter as a prefilter. This
   yields candidate spans, but does not identify the item or its size.
2. Item-sized windows around the candidate spans are fingerprinted.
3. A multi-index lookup over the item fingerprints finds the candidate items for each window.
4. Candidates are verified by the exact weighted similarity of their shingles.

Uses only built-in Spark functions. Only texts with a candidate span are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import join_lookup, store, text_or_empty, with_computed
from tickloom.llm.screens import BloomFilter, bloom_filtered_join
from tickloom.llm.simhash import SimHash, find_similar_fingerprints

# Word counts are bucketed by powers of this ratio. Items in the same `size` bucket share windows.
_SIZE_BUCKET_RATIO = 1.1
# Maximum number of words by which the best window may start or end outside a candidate span.
_SLIDE = 4
# Unrelated fingerprints differ in half of their bits; those at the similarity threshold, a quarter.
_UNRELATED_SHARE = 0.37


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for contamination. Words are lowercased sequences of letters and digits.

    A window with the same word count as an item matches it if their similarity is at least
    `min_similarity`, which allows about one edit per eight words. Windows are searched around every
    span that starts and ends with a benchmark n-gram of `run_words` words, has such n-grams at a
    third or more of its positions, and is at least `min_stretch` of the item's length. Verbatim
    copies are always detected. An item shorter than `run_words` matches exactly those texts that
    contain its words consecutively.
    """

    min_similarity: float = 0.75
    run_words: int = 5
    min_stretch: float = 0.6
    simhash: SimHash = SimHash()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the best-matching window for each contaminated (document, benchmark item) pair.

    The columns are `doc_id`, `item_id`, `similarity` and the window's 0-based `first_word`. Ties go
    to the earliest window. A document shorter than an item is compared as a single window. Null
    texts and texts without words never match. Items with identical words are deduplicated, keeping
    the smallest id. Rows that share a `doc_id`, including null, are treated as one document. Other
    columns are ignored.
    """
    words, simhash = F.col("words"), rule.simhash
    items = store(
        with_computed(benchmark.select("item_id", "text"), words=_words())
        .filter(F.size(words) > 0)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("size", _size_bucket(F.size(words)))
        .transform(_with_fingerprint, simhash)
    )
    # Safe to collect: one row per size bucket, and 150 buckets cover items of up to a million words.
    lengths = sorted(
        n for _, n in items.groupBy("size").agg(F.mode(F.size(words), True)).collect()
    )

    # Wrap the id in a struct to make the join key null-safe.
    texts = docs.select(F.struct("doc_id").alias("doc"), "text")
    excerpts = store(
        _extract_excerpts(
            texts, _find_candidate_spans(texts, items, lengths, rule), rule
        )
    )
    windows = _with_fingerprint(_build_windows(excerpts, lengths, rule), simhash)
    windows = store(windows.select("excerpt", "size", "fingerprint"))

    neighbors = find_similar_fingerprints(windows, items, simhash)
    close_neighbors = neighbors.filter(
        F.col("distance") <= _UNRELATED_SHARE * simhash.bits
    )
    indexed_items = items.withColumnRenamed("fingerprint", "indexed").withColumn(
        "n", F.size(words)
    )
    candidates = (
        join_lookup(windows, close_neighbors, ["size", "fingerprint"])
        .select("excerpt", "size", "indexed")
        .distinct()
        .join(indexed_items, ["size", "indexed"])
        .join(excerpts, "excerpt")
    )
    best_match = F.max(
        F.struct("similarity", (-F.col("first_word")).alias("earliness"))
    )
    return (
        _score_sliding_windows(candidates, simhash)
        .filter(F.col("similarity") >= rule.min_similarity)
        .groupBy("doc.doc_id", "item_id")
        .agg(
            best_match["similarity"].alias("similarity"),
            (-best_match["earliness"]).alias("first_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, and its matched item count `n_items`.

    `item_id` and `similarity` describe the closest match, or are null if there is none. Ties go to
    the smallest item id. Nulls and duplicates are handled as in `find_contamination`.
    """
    closest_item = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
        "item_id"
    )
    matches = (
        find_contamination(docs, benchmark, rule)
        .groupBy(F.struct("doc_id").alias("doc"))
        .agg(
            F.count("*").alias("n_items"),
            closest_item,
            F.max("similarity").alias("similarity"),
        )
    )
    return join_lookup(
        docs.select(F.struct("doc_id").alias("doc")), matches, ["doc"], "left"
    ).select(
        "doc.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents matched by `find_contamination`, preserving all columns."""
    contaminated_ids = store(
        find_contamination(docs, benchmark, rule).select("doc_id").distinct()
    )
    bloom_filter = BloomFilter(contaminated_ids, "doc_id")
    join_condition = docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"])
    false_positives = bloom_filter.passing(docs, "doc_id").join(
        contaminated_ids.hint("merge"), join_condition, "left_anti"
    )
    return bloom_filter.failing(docs, "doc_id").union(false_positives)


def _find_ngram_matches(
    texts: DataFrame, items: DataFrame, lengths: list[int], rule: ContaminationRule
) -> DataFrame:
    """Find benchmark n-grams of `width` words in each `doc`, flagging those that start or end an item."""
    words = F.col("words")
    position = F.col("position")
    width = F.col("width")
    ngram_words = (
        F.when(width > i, F.get(words, position + i)) for i in range(rule.run_words)
    )
    ngram_hash = F.xxhash64(*ngram_words).alias("run")
    last_position = F.size(words) - width
    positions = F.explode(F.sequence(F.lit(0), last_position))

    boundary_flags = F.bool_or(position == 0).alias("opens"), F.bool_or(
        position == last_position
    ).alias("closes")
    benchmark_ngrams = store(
        items.withColumn("width", F.least(F.size(words), F.lit(rule.run_words)))
        .withColumn("position", positions)
        .groupBy(ngram_hash)
        .agg(*boundary_flags)
    )
    # An item shorter than `run_words` is a single n-gram, so also generate n-grams of its length.
    widths = sorted({rule.run_words, *(n for n in lengths if n < rule.run_words)})
    doc_ngrams = (
        with_computed(texts, words=_words())
        .withColumn("width", F.explode(F.lit(widths)))
        .filter(last_position >= 0)
        .withColumn("position", positions)
        .select("doc", "width", "position", ngram_hash)
    )
    return (
        bloom_filtered_join(doc_ngrams, benchmark_ngrams, "run").drop("run").distinct()
    )


def _find_candidate_spans(
    texts: DataFrame, items: DataFrame, lengths: list[int], rule: ContaminationRule
) -> DataFrame:
    """Collect each `doc`'s spans that satisfy the rule into `all`, as (`first` word, `length`).

    A span starts at the first of a series of consecutive n-gram matches or at an item's first
    n-gram, and ends likewise. This separates overlapping or adjacent items. A span may contain
    gaps caused by edits.
    """
    position = F.col("position")
    doc_window = Window.partitionBy("doc", "width").orderBy("position")
    prev_is_adjacent = F.lag(position).over(doc_window).eqNullSafe(position - 1)
    next_is_adjacent = F.lead(position).over(doc_window).eqNullSafe(position + 1)
    matches = _find_ngram_matches(texts, items, lengths, rule).withColumns(
        {
            "number": F.row_number().over(doc_window),
            "opens": F.col("opens") | ~prev_is_adjacent,
            "closes": F.col("closes") | ~next_is_adjacent,
        }
    )
    lookahead_window = doc_window.rangeBetween(
        0, int(max(lengths, default=0) * _SIZE_BUCKET_RATIO**3)
    )
    span_ends = F.collect_list(
        F.when(F.col("closes"), F.struct(position, "number"))
    ).over(lookahead_window)
    num_positions = F.col("end.position") - position + 1
    num_matches = F.col("end.number") - F.col("number") + 1
    length = num_positions + F.col("width") - 1
    return (
        matches.filter(F.col("opens") | F.col("closes"))
        .withColumn("ends", span_ends)
        .filter("opens")
        .withColumn("end", F.explode("ends"))
        .filter(
            (3 * num_matches >= num_positions)
            & (F.size(_compatible_lengths(length, lengths, rule)) > 0)
        )
        .groupBy("doc")
        .agg(
            F.collect_list(
                F.struct(position.alias("first"), length.alias("length"))
            ).alias("all")
        )
    )


def _extract_excerpts(
    texts: DataFrame, spans: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per span, with an `excerpt` id and the `context` words starting at `offset`."""
    first, length = F.col("first"), F.col("length")
    margin = (
        F.ceil(length * (_SIZE_BUCKET_RATIO / rule.min_stretch - 1)).cast("int")
        + _SLIDE
    )
    offset = F.greatest(F.lit(0), first - margin)
    return (
        with_computed(bloom_filtered_join(texts, store(spans), "doc"), words=_words())
        .select("doc", "words", F.inline("all"))
        .select(
            F.monotonically_increasing_id().alias("excerpt"),
            "doc",
            offset.alias("offset"),
            (first - offset).alias("first"),
            length,
            F.slice("words", offset + 1, first - offset + length + margin).alias(
                "context"
            ),
        )
    )


def _build_windows(
    excerpts: DataFrame, lengths: list[int], rule: ContaminationRule
) -> DataFrame:
    """Build a window for each span, plus start- and end-aligned ones per compatible item length."""
    first, length = F.col("first"), F.col("length")

    def align_to_span_ends(n: Column) -> Column:
        return F.array(
            F.array(first, n), F.array(F.greatest(F.lit(0), first + length - n), n)
        )

    aligned_windows = F.flatten(
        F.transform(_compatible_lengths(length, lengths, rule), align_to_span_ends)
    )
    start, n = F.col("window")[0], F.col("window")[1]
    exploded_windows = F.explode(
        F.array_union(aligned_windows, F.array(F.array(first, length)))
    )
    windows = excerpts.withColumn("window", exploded_windows)
    return with_computed(
        windows, size=_size_bucket(n), words=F.slice("context", start + 1, n)
    )


def _score_sliding_windows(candidates: DataFrame, simhash: SimHash) -> DataFrame:
    """Compute the `similarity` between an `n`-word item and each `n`-word window along the span."""
    n, start = F.col("n"), F.col("start")
    aligned_starts = F.col("first"), F.col("first") + F.col("length") - n

    def clamp_to_context(position: Column) -> Column:
        return F.greatest(F.lit(0), F.least(position, F.size("context") - n))

    min_start = F.least(*aligned_starts) - _SLIDE
    max_start = F.greatest(*aligned_starts) + _SLIDE
    return (
        candidates.withColumn(
            "start",
            F.explode(F.sequence(*map(clamp_to_context, (min_start, max_start)))),
        )
        .transform(with_computed, words=F.slice("context", start + 1, n))
        .transform(with_computed, ours=simhash.shingles(F.col("words")))
        .transform(
            with_computed,
            similarity=simhash.similarity(F.col("ours"), F.col("shingles")),
        )
        .withColumn("first_word", F.col("offset") + start)
    )


def _compatible_lengths(
    span_length: Column, lengths: list[int], rule: ContaminationRule
) -> Column:
    """Return the typical item lengths compatible with a span, allowing for inserted words."""
    item_lengths = F.lit(lengths).cast("array<int>")
    return F.filter(
        item_lengths,
        lambda n: span_length.between(rule.min_stretch * n, _SIZE_BUCKET_RATIO**2 * n),
    )


def _with_fingerprint(rows: DataFrame, simhash: SimHash) -> DataFrame:
    shingled = with_computed(rows, shingles=simhash.shingles(F.col("words")))
    return shingled.withColumn("fingerprint", simhash.fingerprint(F.col("shingles")))


def _size_bucket(words: Column) -> Column:
    return F.floor(F.log(_SIZE_BUCKET_RATIO, words)).cast("int")


def _words() -> Column:
    word_pattern = F.lit(r"[\p{L}\p{M}\p{N}]+")
    return F.regexp_extract_all(F.lower(text_or_empty("text")), word_pattern, 0)
