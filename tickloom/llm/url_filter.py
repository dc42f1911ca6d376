"""URL filtering by explicit rules, falling back to a character n-gram likelihood ratio.

One Markov model is fitted on accepted URLs and one on rejected URLs. Counting, smoothing and
scoring use only joins, aggregations and built-in Spark functions. Rules and counts are DataFrames
and can be of any size.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.calibration import Calibration, fit_calibration
from tickloom.llm.frames import join_lookup, store, text_or_empty, with_computed
from tickloom.sources.tables import create_local_df

RULES_SCHEMA = "verdict string, host string, path string"

_CLASSES = ("accepted", "rejected")
_RULE_MATCH_COLUMNS = ("host", "path", "rule", "verdict")
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5


class Rule(NamedTuple):
    """An allow or block `verdict` for a `host`, including its subdomains, and a `path` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MarkovSettings:
    """Settings for the variable-order Markov models.

    Each character is predicted from up to `order` preceding characters. Each model ignores
    contexts seen fewer than `min_context_count` times.
    """

    order: int = 4
    min_context_count: int = 2


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts for both Markov models, and a calibration from log ratio to probability."""

    counts: DataFrame
    settings: MarkovSettings
    calibration: Calibration = Calibration((1.0,), 0.0)

    def score(self, df: DataFrame) -> DataFrame:
        """Add or replace `log_ratio` and `accept_probability`, computed from each row's full `url`.

        `log_ratio` is the accepted model's log likelihood minus the rejected model's, averaged per
        character including the end marker. A null URL is treated as empty.
        """
        return _with_url_columns(df, self.scores_by_digest(df))

    def scores_by_digest(self, df: DataFrame) -> DataFrame:
        """Return `log_ratio` and `accept_probability` for each distinct URL, keyed by `digest`."""
        urls = df.select(_url_digest(), "url")
        ngrams = urls.select(
            "digest", F.explode(_char_ngrams(self.settings.order)).alias("gram")
        )
        ratios = join_lookup(
            ngrams, self._gram_ratios(ngrams.select("gram").distinct()), ["gram"]
        )
        # Average as decimal so the result does not depend on the order partitions are summed in.
        mean_ratio = (
            F.avg(F.col("ratio").cast("decimal(18, 12)"))
            .cast("double")
            .alias("log_ratio")
        )
        log_odds = (
            self.calibration.slopes[0] * F.col("log_ratio") + self.calibration.intercept
        )
        url_ratios = ratios.groupBy("digest").agg(mean_ratio)
        return url_ratios.withColumn("accept_probability", 1 / (1 + F.exp(-log_odds)))

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Return the log-likelihood ratio of each n-gram's last character given its context."""
        order, gram = self.settings.order, F.col("gram")
        levels = [
            (
                gram.substr(order - length + 1, length),
                gram.substr(order - length + 1, length + 1),
            )
            for length in range(order + 1)
        ]
        lookup_keys = F.array_distinct(
            F.array(*(key for level in levels for key in level))
        )
        stats_map = F.map_from_entries(
            F.collect_list(F.struct("string", F.struct(*_CLASSES)))
        )

        def smoothed_probability(label: str) -> Column:
            """Apply Witten-Bell interpolation from the empty context to the longest known one."""
            estimate = F.lit(_UNSEEN_CHAR_PROBABILITY)
            for context, ngram in levels:
                context_stats = F.col("known")[context][label]
                ngram_stats = F.col("known")[ngram][label]
                is_frequent = context_stats["followers"] >= max(
                    1, self.settings.min_context_count
                )
                total = context_stats["followers"] + context_stats["kinds"]
                discounted = F.when(
                    is_frequent, F.coalesce(ngram_stats["count"], F.lit(0)) / total
                ).otherwise(0.0)
                estimate = (
                    discounted
                    + F.when(is_frequent, context_stats["kinds"] / total).otherwise(1.0)
                    * estimate
                )
            return estimate

        return (
            ngrams.withColumn("string", F.explode(lookup_keys))
            .join(self.counts, "string", "left")
            .groupBy("gram")
            .agg(stats_map.alias("known"))
            .select(
                "gram",
                F.log(
                    smoothed_probability("accepted") / smoothed_probability("rejected")
                ).alias("ratio"),
            )
        )


def fit_url_model(
    labelled: DataFrame, settings: MarkovSettings = MarkovSettings()
) -> UrlModel:
    """Fit both Markov models on all rows of `url` and boolean `accepted`, ignoring null labels.

    Calibration uses a held-out fifth of the URLs, scored by models fitted on the rest. Only a
    histogram of those scores is collected. With no labelled URLs, every probability is 0.5.
    """
    return _fit_weighted(
        labelled.select("url", "accepted", F.lit(1).alias("copies")), settings
    )


def apply_rules(pages: DataFrame, rules: DataFrame | Sequence[Rule]) -> DataFrame:
    """Add or replace each `url`'s `host`, `path`, and matching `rule` and `verdict` (or null).

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    continues up to `?` or `#`. Both are empty if the URL is null or has no `://`. The longest
    matching rule wins, and block takes precedence on ties.

    `rules` may be a DataFrame of any size with `RULES_SCHEMA`, such as a public blocklist. Rules
    are deduplicated, a null host or path never matches, and an unknown verdict raises `ValueError`.
    """
    return _with_url_columns(
        pages, _match_rules(pages, rules).select(_url_digest(), *_RULE_MATCH_COLUMNS)
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame | Sequence[Rule],
    model: UrlModel | None = None,
    min_accept_probability: float = 0.5,
) -> DataFrame:
    """Return all rows with the `apply_rules` and `UrlModel.score` columns and a non-null `verdict`.

    A URL that matches no rule is allowed if its `accept_probability` is at least the minimum. If no
    `model` is given, one is fitted on all rule-matched URLs, which generalises the rules to similar
    URLs. Duplicate rows all count towards the fit and each gets a verdict, but every distinct URL
    is matched and scored only once.
    """
    matches = store(_match_rules(pages, rules))
    labelled = matches.select(
        "url", "copies", (F.col("verdict") == "allow").alias("accepted")
    )
    model = model or _fit_weighted(labelled, MarkovSettings())
    meets_threshold = F.col("accept_probability") >= min_accept_probability
    verdict = F.coalesce("verdict", F.when(meets_threshold, "allow").otherwise("block"))
    scored = matches.select(_url_digest(), *_RULE_MATCH_COLUMNS).join(
        model.scores_by_digest(matches), "digest"
    )
    return _with_url_columns(pages, scored.withColumn("verdict", verdict))


def _fit_weighted(labelled: DataFrame, settings: MarkovSettings) -> UrlModel:
    """Fit as in `fit_url_model`, weighting each row by its `copies` column."""
    accepted = F.col("accepted")
    labelled = labelled.filter(accepted.isNotNull())
    is_held_out = (
        F.pmod(F.xxhash64(text_or_empty("url")), F.lit(_CALIBRATION_FOLDS)) == 0
    )
    class_counts = [
        F.sum(F.when(in_class, F.col("copies")).otherwise(0)).alias(label)
        for label, in_class in zip(_CLASSES, (accepted, ~accepted))
    ]
    ngrams = store(
        labelled.withColumn("held_out", is_held_out)
        .withColumn("gram", F.explode(_char_ngrams(settings.order)))
        .groupBy("held_out", "gram")
        .agg(*class_counts)
    )
    fold_model = UrlModel(
        _count_ngrams(ngrams.filter(~F.col("held_out")), settings.order), settings
    )
    histogram = (
        fold_model.score(labelled.filter(is_held_out))
        .groupBy(F.round("log_ratio", 3))
        .agg(*class_counts)
    )
    bins = np.array(sorted(histogram.collect()), dtype=float).reshape(-1, 3)
    calibration = fit_calibration(bins[:, :1], bins[:, 1], bins[:, 2])
    return UrlModel(_count_ngrams(ngrams, settings.order), settings, calibration)


def _match_rules(pages: DataFrame, rules: DataFrame | Sequence[Rule]) -> DataFrame:
    """Return each distinct `url` with its row count (`copies`) and the `apply_rules` columns.

    Each host suffix first looks up the path lengths of its rules. Truncating the URL's path to each
    length then gives an equi-join key, which avoids fanning out to every rule of a rule-heavy host.
    """
    rules, depths = _prepare_rules(pages.sparkSession, rules)
    prefix_lengths = rules.groupBy("ending").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    url_pattern = r"://([^/?#]*)([^?#]*)"
    host = F.regexp_extract("url", url_pattern, 1)
    urls = with_computed(
        pages.groupBy(text_or_empty("url").alias("url")).agg(
            F.count("*").alias("copies")
        ),
        host=F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=F.regexp_extract("url", url_pattern, 2),
    )
    host_suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in depths))
    )
    path_prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    with_lengths = join_lookup(
        urls.withColumn("ending", F.explode(host_suffixes)),
        prefix_lengths,
        ["ending"],
        "left",
    )
    keyed_urls = with_lengths.withColumn("prefix", F.explode_outer(path_prefixes))

    rule = F.concat("ending", "prefix").alias("rule")
    match_priority = F.when(
        F.isnotnull("verdict"), F.struct(F.length(rule), "verdict", rule)
    )
    return (
        keyed_urls.join(rules, ["ending", "prefix"], "left")
        .groupBy(*urls.columns)
        .agg(F.max(match_priority).alias("winner"))
        .select(*urls.columns, "winner.rule", "winner.verdict")
    )


def _prepare_rules(
    spark: SparkSession, rules: DataFrame | Sequence[Rule]
) -> tuple[DataFrame, list[int]]:
    """Validate the rules and materialise one `verdict` per host suffix (`ending`) and `prefix`.

    Also returns the distinct numbers of domain labels in the rule hosts.
    """
    rules_df = (
        rules
        if isinstance(rules, DataFrame)
        else create_local_df(spark, rules, RULES_SCHEMA)
    )
    is_invalid = ~F.col("verdict").isin("allow", "block").eqNullSafe(True)
    depth = F.array_size(F.split("host", r"\."))
    invalid_count, depths = rules_df.agg(
        F.count_if(is_invalid), F.collect_set(depth)
    ).first()
    if invalid_count:
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    grouped = rules_df.groupBy(
        F.col("host").alias("ending"), F.col("path").alias("prefix")
    )
    return store(grouped.agg(F.max("verdict").alias("verdict"))), sorted(depths) or [1]


def _url_digest() -> Column:
    """Return a 128-bit hash of `url`, wide enough that collisions are negligible in any crawl."""
    return F.unhex(F.sha2(text_or_empty("url"), 256).substr(1, 32)).alias("digest")


def _with_url_columns(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join `lookup_df` on the URL `digest`, adding its columns to `df` or replacing them."""
    joined = join_lookup(
        df.select(_url_digest(), F.struct("*").alias("row")), lookup_df, ["digest"]
    )
    row = F.col("row")
    for name in lookup_df.drop("digest").columns:
        row = row.withField(name, F.col(name))
    return joined.select(row.alias("row")).select("row.*")


def _char_ngrams(order: int) -> Column:
    """Return the `order + 1` character n-grams of `url`, padded with start and end markers."""
    padded = F.concat(F.lit(_START * order), text_or_empty("url"), F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{order + 1}}}))."), 1)


def _count_ngrams(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute per-class statistics for every `string` of up to `order + 1` characters.

    These are its `count` and the total (`followers`) and distinct (`kinds`) number of characters
    that follow it.
    """
    suffixes = F.array(
        *(F.right("gram", F.lit(length + 1)) for length in range(order + 1))
    )
    suffix_counts = (
        ngrams.select(F.explode(suffixes).alias("ending"), *_CLASSES)
        .groupBy("ending")
        .agg(*(F.sum(label).alias(label) for label in _CLASSES))
    )
    ngram_and_context = F.array("ending", F.left("ending", F.length("ending") - 1))
    is_context = F.col("use") == 1

    def class_stats(label: str) -> Column:
        return F.struct(
            F.sum(F.when(~is_context, F.col(label))).alias("count"),
            F.sum(F.when(is_context, F.col(label))).alias("followers"),
            F.count_if(is_context & (F.col(label) > 0)).alias("kinds"),
        ).alias(label)

    return store(
        suffix_counts.select(
            F.posexplode(ngram_and_context).alias("use", "string"), *_CLASSES
        )
        .groupBy("string")
        .agg(*map(class_stats, _CLASSES))
    )
