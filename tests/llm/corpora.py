"""Small corpora for tests. All languages, texts and pages are synthetic, including the insults."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "ka": ["ka", "ki", "to", "ru", "ne", "mo", "sa", "yu", "ha", "chi"],
    "ol": ["ol", "ar", "el", "li", "bé", "do", "va", "ñu", "es", "que"],
    "zg": ["zg", "sch", "ür", "pf", "ung", "tz", "ei", "wä", "ck", "ber"],
    "жа": ["жа", "бо", "ви", "ду", "ле", "мы", "ня", "ро", "сю", "те"],
}
INSULTS = ("blockhead", "nincompoop", "dunderpate", "numbskull")
# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "id",
    "row",
    "key",
    "size",
    "count",
    "items",
    "words",
    "lines",
    "score",
    "rank",
    "leaf",
    "part",
    "host",
    "rule",
    "ids",
    "start",
    "length",
    "offset",
    "kept",
    "document",
    "language",
    "n_words",
    "component_id",
    "_0",
    "odd `name.",
)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(2)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator:
    """Generator of synthetic text with the Zipf-like word frequencies of a natural language."""

    def __init__(self, seed: int = 0, language: str = "ka") -> None:
        self.random = random.Random(seed)
        self._vocabulary = [
            "".join(parts)
            for size in (1, 2, 3)
            for parts in product(SYLLABLES[language], repeat=size)
        ]
        self._weights = list(
            accumulate(1 / (rank + 5) for rank in range(len(self._vocabulary)))
        )

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._vocabulary, cum_weights=self._weights, k=count)

    def sentence(self, count: int = 12) -> str:
        return " ".join(self.words(count)).capitalize() + "."

    def text(self, num_sentences: int = 8) -> str:
        return "\n".join(self.sentence() for _ in range(num_sentences))

    def edited(
        self, text: str, num_edits: int, replacements: Sequence[str] = ()
    ) -> str:
        """Replace ``num_edits`` random words with words sampled from ``replacements`` (default: the vocabulary)."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.random.choice(replacements or self._vocabulary)
        return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    """Return edge cases: null and blank texts, unusual characters and whitespace, and a very long word and text."""
    return [
        None,
        "",
        " ",
        "\n\t \r\n",
        "a",
        "two words",
        "12 34 !?",
        "  lead and trail  ",
        "x\x00y \x0b\x0c z\x1f",
        "Ünïcödé İSTANBUL 点検 😀 e\u0301",
        "no\u00a0break\u2003wide\u3000 space\u0085 next\u2028 line",
        "it's  we'll\n\n\nthey",
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "k" * 20_000,
        TextGenerator(99).text(6000),
    ]
