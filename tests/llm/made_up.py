"""Small made-up documents with odd rows, for tests of several operators."""

from __future__ import annotations

import random

CLASHING = "id long, row int, mix string, item long, bits long, kept string, grade int, rate double, source_size long, own long, of string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"


def documents(spark, rows):
    """A table of (doc_id, text, lang, source), with further columns whose names operators may use themselves."""
    filled = [(i, t, lang, source, len(t or ""), 1, 1, "m", 1, 1, "k", 1, 0.5, 1, 1, "o") for i, t, lang, source in rows]
    return spark.createDataFrame(filled, SCHEMA)


def sentences(seed: int, words: list[str], count: int) -> str:
    return " ".join(random.Random(seed).choices(words, k=count))


ODD = [
    (900, None, None, None),
    (901, "", "en", ""),
    (902, " \n\t ", None, "web"),
    (903, "x", "en", "web"),
    (903, "x", "en", "web"),
    (904, "été 😀 \x00 " * 2000, "fr", "book"),
    (None, "a text without an id", None, "web"),
]
