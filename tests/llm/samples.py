"""Small made-up documents for the tests, odd ones included."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_tokens string"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(count)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, tied, repeated, non-ASCII and very long texts."""
    long = " ".join(words(1, 30_000))
    shared = " ".join(words(2, 60))
    return [
        None,
        "",
        "  \n\t ",
        "one",
        "One",
        "a b c d e",
        "a b c d e",
        shared,
        shared,
        shared + " " + " ".join(words(3, 5)),
        " ".join(words(4, 40)) + " " + shared,
        "É ü ß Σ ΑΣ 日本語 \x1c 😀 é <|endoftext|>  x y\x0bz",
        long,
        long[:-40],
        "x" * 50_000,
        "line one here\nline one here\n\nline two\n" * 4,
        "the same eight words come here again and again " * 6,
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents 0, 1, 2, ... with an extra column named like an output."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
