"""Token ids of whole texts, encoded once per distinct word.

Byte-pair encoders spend nearly all their time on words they have seen
before. No merge reaches across the space in front of a word, so a text is cut
there, each distinct piece is encoded once per Python worker, and the ids of a
text are its pieces' ids joined. The result equals encoding the text in one go.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from string import punctuation
from struct import pack

import regex

# The last space of a run belongs to the word that follows it.
WORD_START = re.compile(" (?=[^ ])")

# How byte-level tokenizers without a pattern of their own split a text.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    itself where Latin-1 prints it, else the next free letter from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def cut_at_words(text: str | None) -> list[str]:
    """The text cut before its words; the space in front of each piece but the first is left out."""
    if not text:
        return []
    return WORD_START.split(text) if "  " in text or text[-1] == " " else text.split(" ")


class PreTokens:
    """Normalizes pieces of text and splits them as a tokenizer file says.

    Reads byte-level tokenizer files, with or without a normalizer and a split
    pattern. Special tokens inside a text stand alone, as the library has it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            self.spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        steps = self.spec["pre_tokenizer"].get("pretokenizers", [self.spec["pre_tokenizer"]])
        own = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        self.words = regex.compile(own[0] if own else BYTE_LEVEL_PATTERN)
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.special_at = re.compile("(" + ("|".join(map(re.escape, self.special)) or r"(?!)") + ")")
        # White space goes with the split, so that ASCII text needs lower case alone.
        normal = self.spec["normalizer"] or {}
        self.lowers = bool(own) and {s["type"] for s in normal.get("normalizers", [normal])
                                     if s} == {"NFC", "Replace", "Lowercase"}
        self.letters = {b: c for b, c in byte_letters().items() if chr(b) != c}
        self.marks = lru_cache(10_000)(lambda run: pack("<%dI" % len(t := self.tokenizer.model.tokenize(run)), *[x.id for x in t]))
        self.space = self.letters[ord(" ")] if self.words.findall(" a") == [" a"] else ""

    def split(self, pieces: list[str]) -> list[list[str]]:
        """The pre-tokens of each piece, in byte letters."""
        out = []
        for piece, plain in zip(pieces, self._normalized(pieces)):
            if self.special_at.search(piece):
                out.append([w for part in self.special_at.split(piece) if part for w in
                            ([part] if part in self.special else self._words(self._normalized([part])[0]))])
            else:
                out.append(self._words(plain))
        return out

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return [w.translate(self.letters) for w in self.words.findall(text)]
        return [self.in_letters(w) for w in self.words.findall(text)]

    def in_letters(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self.letters)

    def _normalized(self, pieces: list[str]) -> list[str]:
        normalizer = self.tokenizer.normalizer
        if normalizer is None or not pieces:
            return pieces
        if self.lowers and all(map(str.isascii, pieces)):
            return [p.lower() for p in pieces]
        together = normalizer.normalize_str("\0".join(pieces)).split("\0")
        return together if len(together) == len(pieces) else [normalizer.normalize_str(p) for p in pieces]


class WordIds(dict):
    """The ids of pieces of text, worked out when first asked for.

    ``lead`` is what stands before each piece. ``keep`` bounds the pieces
    remembered; when it is reached the memory starts afresh, which costs time
    but never changes an id.
    """

    def __init__(self, pre: PreTokens, lead: str, keep: int):
        super().__init__()
        self.pre, self.lead, self.keep = pre, lead, keep

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.keep:
            self.clear()
        pre, tokenize = self.pre, self.pre.tokenizer.model.tokenize
        word = piece.rstrip(punctuation)
        if len(word) < len(piece) and word.isalpha():
            # Marks behind a word are a pre-token of their own.
            found = self[word] + pre.marks(piece[len(word):])
        elif pre.lowers and piece.isascii() and piece.isalpha() and not piece.islower():
            found = self[piece.lower()]
        else:
            if piece.isalpha() and max(piece) < "\u0100":
                # Latin-1 letters need no normal form and are one pre-token.
                word = piece.lower() if pre.lowers else piece
                words = [(pre.space if self.lead else "") + (word if word.isascii() else pre.in_letters(word))]
            else:
                words = pre.split([self.lead + piece])[0]
            ids: list[int] = []
            for word in words:
                ids += [pre.special[word]] if word in pre.special else [t.id for t in tokenize(word)]
            found = pack("<%dI" % len(ids), *ids)
        self[piece] = found
        return found


class WordEncoder:
    """A tokenizer with a memory of the words it has encoded."""

    def __init__(self, path: str, keep: int = 1_000_000):
        pre = PreTokens(path)
        self.first, self.others = WordIds(pre, "", keep // 8), WordIds(pre, " ", keep)
        # Such tokenizers make all white space one space; words then don't stick together over line ends.
        self.lines_as_spaces = pre.lowers

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit numbers; none for a null text."""
        if not text:
            return b""
        if self.lines_as_spaces:
            text = text.replace("\n", " ")
        first, *others = cut_at_words(text)
        return self.first[first] + b"".join(map(self.others.__getitem__, others))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker, kept from task to task."""
    return WordEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
