"""Synthetic text and helpers for building test data."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  spaces  ",
    "It's 12:30, isn't it?\n\n  Yes   it is \x1c \x85 \x00 !",
    "Żółć ÄÖÜ İ 確認しました 🙂🙂 ▁literal",
    "before  <|endoftext|> after\n <|endoftext|>",
]


def generate_text(num_words: int, seed: int = 0) -> str:
    rng = random.Random(str(seed))
    syllables = "ka lo mi ne ru ta shi vo pe da zu ber".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(dict.fromkeys([*column_names.split(), "a.b"], F.lit("clash")))
