"""Synthetic texts for the corpus tests, and helpers for reading the sample tables."""

from random import Random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.tables import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc id hash lines spans span words size group value source score bytes gram digest "
    "component_id kept url_hash content_digest message delta latest part head body end a.b"
).split()

# Synthetic texts that would expose an incorrect tokenizer fast path.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \t and a tab ",
    "It's done.\nNext,\n\nthen \nmore\n ",
    "Line\r\nends; ÉCOLE, İstanbul, ΟΔΟΣ! straße? e\u0301 \u0301a",
    "a<|endoftext|> b <|startoftext|>\n <|endoftext|> <s></s> <unk> <0x41>",
    "no\u00a0break \u00a0 and \u3000wide \u0085 \x1c \x00 nul",
    "数字123 4567 🙂🙂 𝒜, текст.",
    "a \u2581marked space",
    "x" * 5000,
    "ab" * 16 + " " + "ab" * 16 + "c",
]


def generate_words(count: int, seed: object) -> list[str]:
    random = Random(str(seed))
    return [
        "".join(random.choices(ascii_lowercase, k=random.randint(2, 9)))
        for _ in range(count)
    ]


def prose(word_count: int, seed: object) -> str:
    return " ".join(generate_words(word_count, seed))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_local_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "extra"
    }


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, *tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))
