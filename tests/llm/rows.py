"""Small made-up tables, odd rows included, and plain Python versions of what words are."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORDS = "the of and a to in is that it was for on are with as his they be at one have this from or had by hot word".split()
ODD = [None, "", "   \n", "one", "Ünï cödé  日本語 words", "🙂 🙃 🙂", "tab\tseparated\x0bwords\x0chere", "x" * 5000, "same same " * 300]


def prose(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ing", "."]) for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """Documents whose other columns have names that operators might use themselves."""
    rows = [(first + i, text, "en", f"s{i % 3}", len(text or ""), "mine", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, result string, size int")


def words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)
