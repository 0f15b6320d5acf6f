"""Small made-up texts, with the odd cases every operation must take."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "ve", "wu", "za", "chi", "dor", "fen", "gul"]


def words(n: int, seed: int) -> list[str]:
    """``n`` invented words."""
    r = random.Random(seed)
    return ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(n)]


def text(n: int, seed: int) -> str:
    return " ".join(words(n, seed))


# Null, empty and blank texts, odd white space, marks, other scripts, special tokens, repeats, a long text.
ODD = [None, "", "   ", "\n\t \x0b", " lead", "trail ", "naïve, Straße. ÀÉÎ Ünï, ÿµª², İstanbul, Ǆ", "two  spaces\n\nand lines ", "don't 's 12,3 !!!", "Éa ßé İ Σας ΣΑΣ",
       "漢字 かな 한국어 🙂🙂 e\u0301 \u0308x", "<|endoftext|>", "a <|endoftext|> b<|startoftext|>c", "aaaa aaaaaaa haha" * 3,
       "same same " * 60, "no\u00a0break\u3000space\x00 nul", text(9000, 1)]


def documents(spark, texts: list, extra: str = "n_words"):
    """Rows of ``doc_id``, ``text`` and a column whose name an operation also uses."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], f"doc_id long, text string, {extra} string")
