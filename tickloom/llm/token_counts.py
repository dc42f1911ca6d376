"""Token counting with a content-addressed cache, so each tokenizer encodes a text only once."""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    join_lookup,
    slice_by_size,
    store,
    text_or_empty,
    with_computed,
)
from tickloom.llm.screens import bloom_filtered_join
from tickloom.sources.stores import AppendLog

CACHE_SCHEMA = "content_digest binary, n_tokens long"

_SLICE_SIZE = 1 << 22
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64
# Normalizers and first pre-tokenizers for which whitespace only separates words and emits no token.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer model, shipped to executors as bytes, and the library that loads it.

    `wordwise` is true if the config guarantees that a text's count is the sum of its words' counts.
    """

    library: str
    model: bytes
    wordwise: bool

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a `tokenizers` `.json` file or a `sentencepiece` `.model` file."""
        model = Path(path).read_bytes()
        if path.endswith(".json"):
            return cls("tokenizers", model, discards_whitespace(json.loads(model)))
        if path.endswith(".model"):
            return cls("sentencepiece", model, wordwise=False)
        raise ValueError(f"expected a .json or .model tokenizer: {path}")

    @property
    def digest(self) -> str:
        """The SHA-256 of the model file and library version, either of which can affect counts."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.model).hexdigest()

    def normalize(self, text: Column) -> Column:
        """Replace nulls with empty strings and collapse whitespace if it cannot affect the count."""
        text = text_or_empty(text)
        if not self.wordwise:
            return text
        # Starting with a character class rather than an alternation lets the regex scan faster.
        return F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))

    def count(self, text: Column) -> Column:
        """Count the tokens in normalized text, without special tokens, truncation or padding."""

        @F.arrow_udf("long")
        def count_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_batch = (_make_word_counter if self.wordwise else _make_text_counter)(
                self._load()
            )
            for batch in batches:
                yield from map(count_batch, slice_by_size(batch, _SLICE_SIZE))

        return count_texts(text)

    def _load(self) -> Callable[[str], int]:
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def count_tokens(
    docs_df: DataFrame, counter: TokenCounter, cache_path: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for the full `text` of each row.

    The cache is an append-only table of counts keyed by the SHA-256 of the normalized text, with one
    `tokenizer=<digest>` partition per tokenizer version. Only distinct, uncached texts are encoded,
    and their counts are appended in one atomic write. Concurrent runs can share a cache: at worst
    they write the same count twice.

    Null text is treated as empty. Null and duplicate ids pass through; other columns are ignored.
    """
    cache = AppendLog(
        docs_df.sparkSession, f"{cache_path}/tokenizer={counter.digest}", CACHE_SCHEMA
    )
    normalized_text = counter.normalize(F.col("text"))
    # Wrap the id in a struct to make the join key null-safe.
    source_key = F.struct("doc_id").alias("source")

    n_bytes = F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes")
    hashed_df = store(
        docs_df.select("doc_id", n_bytes, _content_digest(normalized_text))
    )
    digests_df = hashed_df.groupBy("content_digest").agg(
        F.min(source_key).alias("source")
    )
    uncached_df = digests_df.join(cache.read(), "content_digest", "left_anti")
    uncached_ids_df = store(uncached_df.select("source").distinct())
    if not uncached_ids_df.isEmpty():
        # Join on id rather than digest so that heavily duplicated texts do not cause skew.
        texts_df = bloom_filtered_join(
            docs_df.select(source_key, "text"), uncached_ids_df, "source"
        )
        texts_df = with_computed(texts_df, text=normalized_text)
        text = F.col("text")
        cache.append(
            texts_df.select(
                _content_digest(text), counter.count(text).alias("n_tokens")
            )
        )

    counts_df = (
        cache.read()
        .join(digests_df, "content_digest", "left_semi")
        .groupBy("content_digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return join_lookup(hashed_df, counts_df, ["content_digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _content_digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256)).alias("content_digest")


def _make_text_counter(count: Callable[[str], int]) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: pa.array(map(count, texts.to_pylist()), pa.int64())


def _make_word_counter(count: Callable[[str], int]) -> Callable[[pa.Array], pa.Array]:
    """Build a counter that encodes each distinct word once per batch and LRU-caches short words."""
    cached_count = lru_cache(_WORD_CACHE_SIZE)(count)

    def count_batch(texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        counts = np.array(
            [
                (
                    cached_count(word)
                    if len(word) <= _MAX_CACHED_WORD_LENGTH
                    else count(word)
                )
                for word in words.dictionary.to_numpy(zero_copy_only=False)
            ]
        )
        totals = np.bincount(
            word_lists.value_parent_indices(), counts[words.indices], len(texts)
        )
        return pa.array(totals.astype(np.int64))

    return count_batch


def discards_whitespace(config: dict) -> bool:
    """Return whether a `tokenizers` config guarantees that whitespace only separates words."""
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
        in _WORDWISE_SPLITS
        and all(token.split() == [token] for token in added_tokens)
    )
