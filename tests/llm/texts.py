"""Small made-up documents for the tests of text operators."""

import random

WORDS = "the quick brown fox jumps over lazy dogs while seven tall ships sail past green hills under pale morning light and nobody minds".split()


def prose(seed: int, n: int) -> str:
    """``n`` made-up words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing", "er"]) for _ in range(n))


def documents(spark, texts, first_id=0):
    """A documents table with one more column, whose name an operator might use itself."""
    rows = [(first_id + k, t, "en", f"source{k % 3}", None if t is None else len(t), "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string")


ODD = [None, "", " \n\t ", "word", "two words", "É à ß 漢字 🙂", "a\x00b", "same same same same same same same same", "x" * 70_000, "\x1c\x1d sep\x85"]
