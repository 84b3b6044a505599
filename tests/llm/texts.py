"""Small test corpora. All text is synthetic, including the low-quality and offensive samples."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mainsight.llm.corpus import SCHEMAS
from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "It's I'LL we've  \n\n 3.14, 2²… (quoted.) END!",
    "a  b \n\n c   　d \x00\x1c\x85 ",
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|> <s></s><unk> <0x41>",
    "Élan é ΑΣ İ J̌ ﬁ① ß 😀𝔘 ՘a \U000323b0b",
    "日本語の文章です。这是中文。ภาษาไทย",
    "▁a▁ ▁" + " " * 70 + "b",
    "a" * 5000,
    "ab, " * 3000,
    "same text twice",
    "same text twice",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0 and null metadata."""
    return make_df(spark, SCHEMAS["documents"], enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus some that collide with operators' intermediate columns."""
    default_names = (
        "row",
        "salt",
        "key",
        "size",
        "n_rows",
        "run",
        "label",
        "words",
        "a.b",
        "_",
    )
    return df.withColumns(dict.fromkeys((*default_names, *column_names), lit("extra")))


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random pseudo-words, most of them distinct."""
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_sentences(rng: random.Random, n_sentences: int) -> str:
    """Generate sentences of random pseudo-words."""
    sentences = (
        " ".join(generate_words(rng, rng.randint(4, 12))) for _ in range(n_sentences)
    )
    return "".join(
        sentence.capitalize() + rng.choice([". ", ". ", ".\n"])
        for sentence in sentences
    )
