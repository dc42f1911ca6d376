"""Toxicity scoring with a support vector machine (SVM) over a subsequence string kernel.

The SVM classifies sentences using Nystroem landmarks. The kernel can skip letters and spaces, so a
known insult is still recognised when obfuscated with inserted characters. A text's score is derived
from its maximum sentence margin and its density of toxic sentences.
"""

import math
import random
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName
from tickloom.llm.calibration import Calibration, fit_calibration
from tickloom.llm.frames import slice_by_size, store, text_or_empty
from tickloom.llm.memory import releasing_memory
from tickloom.llm.ragged import positions_in_runs
from tickloom.llm.string_kernel import Landmarks, Sentences, SubsequenceKernel

TOXICITY_THRESHOLD = 0.7

_SLICE_SIZE = 1 << 21
_CLEAN_MARGIN = -1.0
_DOUBTFUL_MARGIN, _CERTAIN_MARGIN = -0.5, 0.5

Sentence = list[str]


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity SVM.

    Training uses at most `max_examples` labelled texts, sampled by id hash, and up to
    `toxic_sentences` sentences from each toxic text. The landmarks are up to `suspects` words most
    associated with toxic texts, one sentence of deletion variants per word, and up to `suspects` of
    the most frequent false-positive words. `cost` trades off training error against margin width.
    """

    max_examples: int = 10_000
    toxic_sentences: int = 4
    suspects: int = 256
    cost: float = 100.0
    passes: int = 2
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM whose sentence margin is `bias + kernel(sentence, landmarks) @ weights`."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float = _CLEAN_MARGIN
    calibration: Calibration = Calibration((4.0, 0.0), 0.0)

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic. Null and wordless texts score as clean."""

        @F.arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(self.calibration.probability(features))
                for features in self._pool(batches)
            )

        return score_texts(text_or_empty(text))

    def evidence(self, text: ColumnOrName) -> Column:
        """Return a text's calibration features: maximum sentence margin and toxicity density."""

        @F.arrow_udf("array<double>")
        def pool_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (pa.array(features.tolist()) for features in self._pool(batches))

        return pool_texts(text_or_empty(text))

    def worst_sentences(self, text: ColumnOrName, limit: int) -> Column:
        """Return the `limit` most toxic sentences with `margin`, `words` and `worst` word index."""

        @F.arrow_udf("array<struct<margin: double, words: array<string>, worst: long>>")
        def find_top_sentences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            fields = {
                "margin": pa.float64(),
                "words": pa.list_(pa.string()),
                "worst": pa.int64(),
            }
            for num_texts, sentences, contributions, margins in self._weigh(batches):
                text_ids = sentences.text_ids
                sizes = sentences.sizes()
                results = [[] for _ in range(num_texts)]
                for i in np.lexsort((-margins, text_ids))[
                    positions_in_runs(text_ids) < limit
                ]:
                    span = slice(sentences.starts[i], sentences.starts[i] + sizes[i])
                    words = [sentences.words[word] for word in sentences.word_ids[span]]
                    results[text_ids[i]].append(
                        (margins[i], words, contributions[span].argmax())
                    )
                yield pa.array(results, pa.list_(pa.struct(fields)))

        return find_top_sentences(text_or_empty(text))

    def _pool(self, batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        for num_texts, sentences, _, margins in self._weigh(batches):
            max_margins = np.full(num_texts, _CLEAN_MARGIN)
            np.maximum.at(
                max_margins, sentences.text_ids, margins.clip(max=_CERTAIN_MARGIN)
            )
            sentence_excess = (
                margins.clip(_DOUBTFUL_MARGIN, _CERTAIN_MARGIN) - _DOUBTFUL_MARGIN
            )
            total_excess = np.bincount(sentences.text_ids, sentence_excess, num_texts)
            word_counts = np.bincount(sentences.text_ids, sentences.sizes(), num_texts)
            # Smooth by 50 words so one borderline word cannot inflate a very short text's density.
            yield np.column_stack(
                [max_margins, np.log1p(100 * total_excess / (word_counts + 50))]
            )

    def _weigh(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[int, Sentences, np.ndarray, np.ndarray]]:
        """Yield the text count, sentences, per-word contributions and margins for each slice."""
        for batch in batches:
            for texts in slice_by_size(batch, _SLICE_SIZE):
                sentences = Sentences.split(texts)
                contributions = self.landmarks.project(sentences, self.weights)
                margins = self.bias + np.add.reduceat(contributions, sentences.starts)
                yield len(texts), sentences, contributions, margins


@releasing_memory
def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the `text` of the `docs` whose `doc_id` has `toxic` 0 or 1 in `labels`.

    The SVM is trained on labelled sentences, and a text may be a single sentence. For longer texts,
    the label is assigned to the highest-scoring sentences (multiple-instance learning; Andrews,
    Tsochantaridis and Hofmann, 2002). Each pass adds the current model's hard negatives. Only the
    selected sentences are collected to the driver.

    Null labels and ids are ignored, rows are deduplicated, and a text with both labels is toxic.
    If no word is associated with toxic texts, e.g. when a class is missing, all texts score clean.
    """
    sampled_labels = (
        labels.filter(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) == 1).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(settings.max_examples)
    )
    examples = store(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(text_or_empty("text")).alias("text"))
    )
    toxic_words = _find_toxic_words(examples, settings.suspects)
    # The initial model only selects training sentences, matching the toxic words without gaps.
    exact_landmarks = Landmarks(
        [[word] for word in toxic_words], replace(settings.kernel, max_gaps=0)
    )
    model = ToxicityModel(exact_landmarks, 1 + np.log1p(list(toxic_words.values())))
    if not toxic_words:
        return model

    toxic, clean = (
        _most_toxic_sentences(
            examples.filter("toxic"), model, settings.toxic_sentences
        ),
        [],
    )
    toxic = _augment_with_obfuscations(
        [row for row in toxic if row.margin > _DOUBTFUL_MARGIN]
    )
    for _ in range(settings.passes):
        hard_negatives = _most_toxic_sentences(
            examples.filter(~F.col("toxic")), model, 1
        )
        # Skip sentences with toxic words: calibration, not the SVM, handles insults in clean texts.
        clean += [
            row for row in hard_negatives if toxic_words.keys().isdisjoint(row.words)
        ]
        false_positives = Counter(
            row.words[row.worst] for row in clean if row.margin > _DOUBTFUL_MARGIN
        )
        words = [
            [word]
            for word in (
                *toxic_words,
                *dict(false_positives.most_common(settings.suspects)),
            )
        ]
        landmarks = Landmarks(
            [*words, *map(_deletion_variants, toxic_words)], settings.kernel
        )
        model = _fit_svm(landmarks, toxic, [row.words for row in clean], settings.cost)

    calibration_rows = sorted(
        examples.select(model.evidence("text"), "toxic").collect()
    )
    features, is_toxic = (np.array(column, float) for column in zip(*calibration_rows))
    return replace(model, calibration=fit_calibration(features, is_toxic, 1 - is_toxic))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` whose `text` scores below `threshold`, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _find_toxic_words(examples: DataFrame, limit: int) -> dict[str, float]:
    """Return the words that occur mostly in toxic texts, mapped to their log-likelihood ratios."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.asarray(batch["toxic"])
            for texts in slice_by_size(batch["text"], _SLICE_SIZE):
                sentences = Sentences.split(texts)
                text_ids = sentences.text_ids.repeat(sentences.sizes())
                pair_keys = np.unique_counts(
                    sentences.word_ids * len(texts) + text_ids
                ).values
                word_ids, is_toxic = (
                    pair_keys // len(texts),
                    labels[pair_keys % len(texts)],
                )
                words = pa.array(sentences.words, pa.string())
                counts = [
                    np.bincount(word_ids[is_toxic == y], minlength=len(words))
                    for y in (1, 0)
                ]
                labels = labels[len(texts) :]
                yield pa.record_batch(
                    [words, *counts], names=["word", "toxic", "clean"]
                )

    toxic, clean = F.col("toxic"), F.col("clean")
    sums = [F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")]
    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "word string, toxic long, clean long"
    )
    word_counts = store(partial_counts.groupBy("word").agg(*sums))
    vocab_size, toxic_total, clean_total = word_counts.agg(F.count("*"), *sums).first()
    if not toxic_total or not clean_total:
        return {}
    base_rate = toxic_total / (toxic_total + clean_total)
    toxic_rate = F.try_divide(toxic, toxic + clean)
    clean_term = F.coalesce(
        clean * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    llr = toxic * F.log(toxic_rate / base_rate) + clean_term
    toxic_words = word_counts.filter(
        (toxic_rate > (1 + base_rate) / 2) & (llr >= math.log(vocab_size) / 2)
    )
    return dict(toxic_words.orderBy(llr.desc(), "word").select("word", llr).take(limit))


def _most_toxic_sentences(
    examples: DataFrame, model: ToxicityModel, per_text: int
) -> list[Row]:
    """Collect the most toxic sentences of each text, in an order independent of partitioning."""
    top_sentences = F.posexplode(model.worst_sentences("text", per_text)).alias(
        "place", "sentence"
    )
    return [
        row.sentence
        for row in sorted(examples.select("doc_id", top_sentences).collect())
    ]


def _deletion_variants(word: str) -> Sentence:
    """Return the word's one-letter deletions, which let the SVM tell insertions from deletions."""
    return [word[:i] + word[i + 1 :] or word for i in range(len(word))]


def _augment_with_obfuscations(sentences: list[Row]) -> list[Sentence]:
    """Return the sentences plus obfuscated variants of each one's most toxic word.

    Variants insert a space or a random letter at each interior position of the word.
    """
    rng = random.Random(0)
    letters = "".join(word for row in sentences for word in row.words)
    return [row.words for row in sentences] + [
        f"{word[:i]}{inserted}{word[i:]}".split()
        for word in sorted({row.words[row.worst] for row in sentences})
        for i in range(1, len(word))
        for inserted in (" ", rng.choice(letters), rng.choice(string.ascii_lowercase))
    ]


def _fit_svm(
    landmarks: Landmarks, toxic: list[Sentence], clean: list[Sentence], cost: float
) -> ToxicityModel:
    """Fit a squared-hinge SVM on Nystroem features plus a bias, using primal Newton iterations."""
    whitening = landmarks.whitening()
    sentences = toxic + clean
    features = np.ones((len(sentences), len(whitening) + 1), np.float32)
    for start in range(0, len(sentences), 1024):
        batch = slice(start, start + 1024)
        features[batch, :-1] = landmarks.similarities(
            sentences[batch]
        ) @ whitening.astype(np.float32)
    targets = np.repeat(np.float32([1, -1]), [len(toxic), len(clean)])

    penalty = np.eye(features.shape[1]) / (2 * cost)
    is_support = np.ones(len(targets), bool)
    for _ in range(30):
        support = features[is_support]
        coefs = np.linalg.solve(
            support.T @ support + penalty, support.T @ targets[is_support]
        )
        # This copy can be as large as the feature matrix, so free it before allocating the next.
        del support
        was_support = is_support
        is_support = targets * (features @ coefs.astype(np.float32)) < 1
        if (was_support == is_support).all():
            break
    return ToxicityModel(landmarks, whitening @ coefs[:-1], float(coefs[-1]))
