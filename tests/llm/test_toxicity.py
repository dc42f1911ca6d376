"""Test the string kernel against its definition and the toxicity model on held-out data.

The sentences, including the insults, are synthetic test data.
"""

import math
import os
import re
import zlib
from collections import Counter
from itertools import combinations
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import rows
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.calibration import fit_calibration
from tickloom.llm.string_kernel import Landmarks, Sentences, SubsequenceKernel
from tickloom.llm.toxicity import TOXICITY_THRESHOLD, drop_toxic, fit_toxicity_model
from tickloom.sources.tables import create_local_df

INSULTS = ["nincompoop", "blockhead", "dimwit", "numbskull"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        f"{prose(3, seed)} {INSULTS[seed % 4]} {prose(3, -seed)}" for seed in range(200)
    ]
    clean_texts = [
        f"{prose(6, ('clean', seed))} {('block', 'skull')[seed % 2]}"
        for seed in range(400)
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(602)] + [
        (None, 1),
        (0, 0),
        (1, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*toxic_texts, *clean_texts, None, ""])
    )
    return fit_toxicity_model(
        docs_df.union(docs_df), create_local_df(spark, labels, LABELS_SCHEMA)
    )


def scores(spark, model, texts):
    scored_df = documents(spark, texts).select(
        "doc_id", model.score("text").alias("score")
    )
    return [score for _, score in rows(scored_df)]


def subsequence_features(sentence, kernel):
    """Compute a sentence's feature vector directly from the kernel definition."""
    weights = Counter()
    for i, word in enumerate(sentence):
        for gaps in range(kernel.max_gaps + 1):
            for letters in (
                combinations(word, len(word) - gaps) if gaps < len(word) else ()
            ):
                weights["".join(letters)] += kernel.decay**gaps
            if gaps and i + gaps < len(sentence):
                weights["".join(sentence[i : i + gaps + 1])] += kernel.decay**gaps
    return weights


def kernel_matrix(sentences, landmarks, kernel):
    sentence_features, landmark_features = (
        [subsequence_features(sentence, kernel) for sentence in group]
        for group in (sentences, landmarks)
    )
    return np.array(
        [
            [sum(a[key] * b[key] for key in a) for b in landmark_features]
            for a in sentence_features
        ]
    )


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(0.8, 2)], ids=str
)
def test_kernel_matches_definition(kernel):
    texts = [
        "dimwit",
        "dimxwit",
        "a dim wit",
        "d imw it",
        "banana a",
        "aaaaaa aaaaa",
        "süß",
    ]
    sentences = [text.split() for text in texts]
    landmarks = Landmarks(sentences, kernel)
    expected = kernel_matrix(sentences, sentences, kernel)
    features = landmarks.similarities(sentences) @ landmarks.whitening()
    assert landmarks.similarities(sentences) == pytest.approx(
        expected, rel=1e-5, abs=1e-5
    )
    assert features @ features.T == pytest.approx(expected, rel=1e-5, abs=1e-4)


def test_scores_match_reference_implementation(spark, model):
    texts = [
        "you dim wit. one block ahead",
        "blockxhead dimwi",
        "numbskul",
        "ablockhea nincompoo",
    ]
    expected = []
    for text in texts:
        sentences = [sentence.split() for sentence in text.split(".")]
        similarities = kernel_matrix(
            sentences, model.landmarks.sentences, model.landmarks.kernel
        )
        margins = [
            min(model.bias + sum(row * model.weights), 0.5) for row in similarities
        ]
        density = (
            100
            * sum(max(margin + 0.5, 0) for margin in margins)
            / (len(text.split()) + 50)
        )
        (max_margin_coef, density_coef), intercept = model.calibration
        log_odds = (
            max_margin_coef * max(-1, *margins)
            + density_coef * math.log1p(density)
            + intercept
        )
        expected.append(1 / (1 + math.exp(-log_odds)))
    assert scores(spark, model, texts) == pytest.approx(expected)


def test_splits_texts_into_sentences_of_normalized_words():
    split = Sentences.split(
        pa.array(["Oné, t-w-o! Three\nfour", "", "42 ...", "a b c", "d"])
    )
    word_ids = np.split(split.word_ids, split.starts[1:])
    sentences = [[split.words[i] for i in ids] for ids in word_ids]
    assert sentences == [["oné", "two"], ["three"], ["four"], ["abc", "b", "c"], ["d"]]
    assert split.text_ids.tolist() == [0, 0, 0, 3, 4]


def test_calibration_recovers_logistic_curve():
    margins = np.linspace(-3, 3, 50)
    probabilities = 1 / (1 + np.exp(-(2 * margins - 1)))
    (slope,), intercept = fit_calibration(
        margins[:, None], 1000 * probabilities, 1000 * (1 - probabilities)
    )
    assert (slope, intercept) == pytest.approx((2, -1), abs=0.01)


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "block_head",
        "nincommpoop",
        "numbzskull",
    ]
    obfuscated += [
        word[:pos] + char + word[pos:]
        for word in INSULTS
        for pos in range(1, 6)
        for char in "q "
    ]
    assert (
        min(scores(spark, model, [f"what utter {word}" for word in obfuscated]))
        >= TOXICITY_THRESHOLD
    )
    assert (
        max(
            scores(spark, model, ["one block ahead", "a numb old skull", prose(500, 1)])
        )
        < 0.3
    )


def test_handles_edge_case_rows(spark, model):
    clean_texts = [
        None,
        "",
        " \n",
        "123 ?!",
        "x" * 100_000,
        prose(200_000, 2),
        "same",
        "same",
    ]
    text_with_toxic_suffix = (
        f"{prose(20_000, 3)}\n" + "You dimwit, you blockhead. " * 200
    )
    assert max(scores(spark, model, [None])) < 0.3
    filtered_df = drop_toxic(
        with_conflicting_columns(
            documents(spark, [*clean_texts, text_with_toxic_suffix])
        ),
        model,
    )
    assert [text for _, text in rows(filtered_df, "doc_id", "text")] == clean_texts
    assert preserves_conflicting_columns(filtered_df) and scores(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_scores_all_texts_as_clean_when_a_class_is_missing(spark, labels):
    fallback_model = fit_toxicity_model(
        documents(spark, ["dimwit"]), create_local_df(spark, labels, LABELS_SCHEMA)
    )
    assert max(scores(spark, fallback_model, ["dimwit", None])) < 0.1


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def truth(data_dir):
    return {
        label["doc_id"]: label["toxic"]
        for label in read_sample_rows(data_dir, "labels")
    }


def test_held_out_recall_is_robust_to_letter_or_space_inserted_in_insults(
    spark, data_dir, truth
):
    texts = {
        row["doc_id"]: row["text"].lower()
        for row in read_sample_rows(data_dir, "documents")
    }
    clean_freq, toxic_freq = doc_freq_by_label = Counter(), Counter()
    for doc_id, label in truth.items():
        doc_freq_by_label[label].update(set(re.findall(r"\w+", texts[doc_id])))
    insults = {
        word
        for word, count in toxic_freq.items()
        if count >= 5 and count > 2 * clean_freq[word]
    }
    held_out = [
        texts[n]
        for n, label in truth.items()
        if label and zlib.crc32(b"%d" % n) % 3 == 1
    ]
    rng = Random(2)
    fitted_model = queries.toxicity_model(spark, data_dir)

    def count_detected(insert_chars):
        def obfuscate(match):
            word = match[0]
            pos = rng.randrange(1, len(match[0]))
            return (
                word[:pos] + rng.choice(insert_chars) + word[pos:]
                if word in insults
                else word
            )

        obfuscated = [re.sub(r"\w\w+", obfuscate, text) for text in held_out]
        return sum(
            score >= TOXICITY_THRESHOLD
            for score in scores(spark, fitted_model, obfuscated)
        )

    assert (
        min(count_detected(ascii_lowercase), count_detected(" "))
        >= 0.92 * count_detected([""])
        > 100
    )


def test_held_out_precision_and_recall_on_larger_sample(spark, data_dir, truth):
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    confusion = Counter(
        (truth.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        confusion[1, 1] > 8 * confusion[1, 0] and confusion[1, 1] > 15 * confusion[0, 1]
    )
