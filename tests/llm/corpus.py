"""Synthetic text and small document tables for the corpus tests."""

import random
import re
from collections.abc import Iterable
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from tests.rows import DataFrameFactory

# Texts with no words or no letters, which every operator must handle.
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "12 + 34", "\x00", "😀"]

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka ri to mu se na lo pi",
    "bb": "sch ein ung ver ach üb keit ten",
    "cc": "eau ment é oi que ier aux on",
    "dd": "ción ña ll ado os ez mi rr",
    "ee": "жи ра то вы ня ск ом ле",
    "ff": "th ing er wh ly ed an st",
    "gg": "yy kk ää ssa lla nen ko ja",
}


class TextGenerator:
    """Generates text in a synthetic language with Zipf-like word frequencies."""

    def __init__(self, seed: int = 0, language: str = "aa"):
        self.random = random.Random(seed)
        vocab_rng = random.Random(language)
        syllables = SYLLABLES[language].split()
        word_syllables = (
            vocab_rng.choices(syllables, k=vocab_rng.randint(2, 5)) for _ in range(3000)
        )
        self._words = ["".join(parts) for parts in word_syllables]
        self._weights = [1 / rank for rank in range(5, 3005)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._words, self._weights, k=count)

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index, word in zip(
            self.random.sample(range(len(words)), num_edits), self.words(num_edits)
        ):
            words[index] = word
        return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(make: DataFrameFactory, texts: Iterable[str | None]) -> DataFrame:
    return make.table("doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("the caller's")))


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the leading columns of ``result`` match a reference query in ``voltweave.llm``."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = pa.table(
            connection.sql((files("voltweave.llm") / f"{query_name}.sql").read_text())
        )
    actual = result.toArrow().select(range(expected.num_columns))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))
