"""Test memory usage of the steps that run on the Spark driver. The sentences are synthetic."""

import subprocess
import sys
import tracemalloc
from pathlib import Path
from random import Random

import tickloom
from tests.llm.corpus import generate_words
from tickloom.llm import toxicity
from tickloom.llm.string_kernel import Landmarks, SubsequenceKernel

READ_VOCABULARY_SCRIPT = """
from pathlib import Path
from tickloom.llm import queries, transducers

def resident():
    return int(Path("/proc/self/status").read_text().partition("RssAnon:")[2].split()[0])

before = resident()
transducers.Vocabulary.from_file(queries.tokenizer_path(queries.ENCODING_TOKENIZER))
print(resident() - before)
"""


def test_svm_fit_makes_at_most_one_copy_of_feature_matrix():
    words = generate_words(200, "landmarks")
    rng = Random(0)
    landmarks = Landmarks([[word] for word in words], SubsequenceKernel())
    clean = [rng.sample(words[10:], 2) for _ in range(20_000)]
    toxic = [[rng.choice(words[:10]), *sentence] for sentence in clean]
    tracemalloc.start()
    try:
        toxicity._fit_svm(landmarks, toxic, clean, cost=100)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    feature_bytes = 4 * len(words) * len(toxic + clean)
    assert peak_bytes < 2.2 * feature_bytes


def test_loading_vocabulary_has_bounded_rss_growth():
    repo_root = Path(tickloom.__file__).parents[1]
    rss_growth_kb = int(
        subprocess.check_output(
            [sys.executable, "-c", READ_VOCABULARY_SCRIPT], cwd=repo_root
        )
    )
    assert rss_growth_kb < 40_000
