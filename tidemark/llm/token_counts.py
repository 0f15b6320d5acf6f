"""Token counts without a tokenizer's encoder: byte-pair merges on arrays.

Pre-tokens of many texts lie in one ragged array of symbols. In each step
every pre-token applies the merge of lowest rank it holds, at all its places,
all pre-tokens at once; what is left when no merge applies are the tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import PreTokens, cut_at_words


class RankMerger:
    """Counts the tokens of pre-tokens by rank-synchronous merging."""

    def __init__(self, pre: PreTokens):
        model = pre.spec["model"]
        self.vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.size = max(self.vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, made = (np.array([self.vocab[x] for x in side], dtype=np.int64) for side in
                             ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        code = left * self.size + right
        order = np.argsort(code, kind="stable")
        self.code, self.rank, self.made = code[order], order, made[order]

    def counts(self, words: list[str]) -> np.ndarray:
        """How many tokens each word ends up with."""
        vocab, suffix = self.vocab, self.suffix
        symbols = np.fromiter((vocab[c] for w in words for c in (*w[:-1], w[-1] + suffix)), dtype=np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        counts = np.bincount(word, minlength=len(words))
        none = len(self.code)
        while len(symbols) > 1:
            code = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.code, code), none - 1)
            fits = (self.code[at] == code) & (word[:-1] == word[1:])
            rank = np.where(fits, self.rank[at], none)
            lowest = np.full(len(words), none)
            np.minimum.at(lowest, word[:-1], rank)
            take = fits & (rank == lowest[word[:-1]])
            if not take.any():
                break
            # In a run of equal symbols each may join one pair only: every second place.
            place = np.arange(len(take))
            run_start = np.maximum.accumulate(np.where(take & ~np.r_[False, take[:-1]], place, 0))
            take &= (place - run_start) % 2 == 0
            symbols[:-1][take] = self.made[at[take]]
            np.subtract.at(counts, word[:-1][take], 1)
            # Words without a merge left are done; the rest goes on, without the right-hand symbols.
            stay = (lowest < none)[word] & ~np.r_[False, take]
            symbols, word = symbols[stay], word[stay]
        return counts


class TokenCounter:
    """Counts tokens of texts; remembers up to ``keep`` pieces of text."""

    def __init__(self, path: str, keep: int = 500_000):
        self.pre = PreTokens(path)
        self.merger = RankMerger(self.pre)
        self.keep = keep
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        # A piece's key is the piece with the space before it; the first has none.
        known, cut = self.known, [cut_at_words(t) for t in texts]
        cut = [words[:1] + [" " + w for w in words[1:]] for words in cut]
        new = {p for pieces in cut for p in pieces if p not in known}
        if len(known) + len(new) > self.keep:
            known.clear()
            new = {p for pieces in cut for p in pieces}
        if new:
            split = self.pre.split(list(new))
            words = list({w for ws in split for w in ws} - self.pre.special.keys())
            tokens = dict.fromkeys(self.pre.special, 1)
            for i in range(0, len(words), 50_000):
                part = words[i:i + 50_000]
                tokens.update(zip(part, self.merger.counts(part).tolist()))
            known.update((p, sum(map(tokens.__getitem__, ws))) for p, ws in zip(new, split))
        return [sum(map(known.__getitem__, pieces)) for pieces in cut]


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter per tokenizer file and Python worker."""
    return TokenCounter(path)


def count_tokens(texts: DataFrame, text: str, tokenizer: str, limit: int) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is a byte-level BPE file of the tokenizers library that every
    machine can read. Counts are the library's own without begin and end
    tokens; special tokens inside a text count as one. A null or empty text
    has 0 bytes and tokens. Every input row stays, repeated rows too; columns
    of these three names are replaced.
    """
    def tokens(column: pa.Array) -> pa.Array:
        counter, rows = token_counter(tokenizer), []
        for i in range(0, len(column), 256):
            rows += counter.count(column[i:i + 256].to_pylist())
        return pa.array(rows, pa.int64())

    n_tokens = F.arrow_udf(tokens, "long")
    return (texts.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("n_tokens", n_tokens(text))
            .withColumn("over_limit", F.col("n_tokens") > limit))
