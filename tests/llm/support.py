"""Small edge-case corpora and reference implementations for the corpus operator tests."""

import random
import re
from collections.abc import Sequence
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import assert_rows_equal, collect_rows
from tillworks.definitions import load_definition
from tillworks.llm.corpus import WORD_PATTERN
from tillworks.llm.encoding import tokenizer_file
from tillworks.operators.frames import literal_frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  they'll've\n\n  spaced  out  , İ. ß. ×. é, ẹ́. ΟΔΟΣ ΟΔΟΣ.",
    "before <|endoftext|> after<|startoftext|>. <|endof text|>",
    "日本語のテキスト。 😀😀 ﻿𝒳 русский, текст! 12345 \x00 각",
    "den" * 2000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "ids start size count copy digest position kept component_id spans n_words epoch shard "
    "_block _other_doc_id"
).split()

SYLLABLES = "ba den fo gul hi jor ka lem mi nor pa quo ri sel tu ver wo".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate synthetic sentences with little overlap between seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 10]).capitalize() for i in range(0, n_words, 10)
    )
    return "".join(f"{sentence}.{rng.choice('  \n')}" for sentence in sentences).strip()


def documents(spark: SparkSession, records: Sequence[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``."""
    rows = [
        (doc_id, text, *(metadata or ("en", "web")), len(text or ""))
        for doc_id, text, *metadata in records
    ]
    return literal_frame(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token ids from encoding the full text directly with the tokenizer library."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def assert_matches_definition(
    result: DataFrame, name: str, **tables: DataFrame
) -> None:
    """Assert that the result matches the named SQL definition on the columns it selects."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        expected: pa.Table = connection.sql(load_definition(name)).to_arrow_table()
    assert_rows_equal(result.select(*expected.column_names), collect_rows(expected))


def assert_no_python_operators(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
