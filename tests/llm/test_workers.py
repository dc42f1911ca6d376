"""Test that task code runs without the package installed on the executors."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from tickloom.llm.encoders import TokenizerFile
from tickloom.llm.page_features import page_forest
from tickloom.llm.page_tree import PageTree
from tickloom.llm.queries import COUNTING_TOKENIZER, tokenizer_path
from tickloom.llm.string_kernel import SubsequenceKernel


def test_cached_functions_are_pickled_by_value_and_reuse_cache_across_tasks():
    tokenizer = TokenizerFile.read(tokenizer_path(COUNTING_TOKENIZER))

    def run_task():
        page_forest(PageTree("<p class=post>a"))
        SubsequenceKernel().features([["word"]])
        tokenizer.encoder().encode(pa.array(["a word"]))
        return tokenizer.encoder()

    worker_script = (
        "import pickle, sys; sys.modules['tickloom'] = None; task = sys.stdin.buffer.read();"
        "assert pickle.loads(task)() is pickle.loads(task)()"
    )
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(run_task),
        check=True,
    )
