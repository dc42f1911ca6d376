"""Test token counts against the tokenizer libraries, and cache reuse. Texts are synthetic."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.builders import rows
from tests.llm.corpus import documents, read_sample_rows, with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.token_counts import TokenCounter, count_tokens
from tickloom.sources.tables import create_local_df

WORDWISE_TOKENIZER_PATH = queries.tokenizer_path(queries.COUNTING_TOKENIZER)
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \n\t",
        "It's  42\r\nkm ",
        "It's 42 km",
        "It's 42 km",
        "e \u0301 e\u0301 ΟΔΟΣ İ",
    ),
    *(
        "a<|endoftext|>b <|ENDOFTEXT|>",
        "no\xa0break\x1cfield\0",
        "x" * 5000,
        "a word " * 70_000,
    ),
]


def make_reference_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_tokenizer_library(spark, tmp_path, name):
    path = queries.tokenizer_path(name)
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    reference_counter = make_reference_counter(path)
    assert rows(count_tokens(docs_df, TokenCounter.from_file(path), str(tmp_path))) == [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch
):
    def get_counts_and_cache_size(texts, path=WORDWISE_TOKENIZER_PATH):
        counts_df = count_tokens(
            documents(spark, texts), TokenCounter.from_file(path), str(tmp_path)
        )
        return [row[2] for row in rows(counts_df)], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert get_counts_and_cache_size(["a b", "a  b\n", "a b", "c"]) == ([2, 2, 2, 1], 2)
    # Stub the counter to return 99 so cache misses can be told apart from hits.
    monkeypatch.setattr(
        TokenCounter, "count", lambda self, text: F.lit(99).cast("long")
    )
    assert get_counts_and_cache_size(["c", "new", "a b"]) == ([1, 99, 2], 3)
    assert get_counts_and_cache_size(
        ["c"], queries.tokenizer_path(queries.ENCODING_TOKENIZER)
    ) == ([99], 4)
    assert get_counts_and_cache_size([]) == ([], 4)


def test_preserves_rows_with_null_and_duplicate_ids(spark, tmp_path):
    data = [(None, "a"), (None, "a b"), (1, "a b c"), (1, "a b c")]
    docs_df = create_local_df(spark, data, "doc_id long, text string")
    counts_df = count_tokens(
        docs_df, TokenCounter.from_file(WORDWISE_TOKENIZER_PATH), str(tmp_path)
    )
    assert rows(counts_df) == [(None, 1, 1), (None, 3, 2), (1, 5, 3), (1, 5, 3)]


def test_sample_document_counts_match_tokenizer_library(spark, sample_dir):
    reference_counter = make_reference_counter(WORDWISE_TOKENIZER_PATH)
    assert rows(queries.document_token_counts(spark, sample_dir)) == sorted(
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            num_tokens := reference_counter(doc["text"]),
            num_tokens > 2048,
        )
        for doc in read_sample_rows(sample_dir, "documents")
    )
