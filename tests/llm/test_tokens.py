"""Token ids, counts, files and packing against the tokenizers library itself."""

from __future__ import annotations

import glob
import json
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD, documents, text
from tidemark.llm.packing import pack_texts
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.token_files import ids_crc32, read_token_files, write_token_files
from tidemark.llm.tokens import WordEncoder, tokenizer_path

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = ODD + [text(n, n) for n in (1, 3, 40, 700, 2500)] + ["same copy"] * 3


def library_ids(name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("keep", [5, 100_000])
def test_encoder_equals_library(name, keep):
    encoder = WordEncoder(tokenizer_path(name), keep)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in TEXTS] == library_ids(name, TEXTS)


@pytest.mark.parametrize("name", FILES)
def test_words_beside_marks_and_line_ends_equal_library(name):
    texts = [f"{a}{word}{b}next" for word in ("word", "Word", "élan", "WORD3", "漢字") for a in ("", "\n", " \n", "<|endoftext|>\n")
             for b in ("...", ".\n", "'s ", "'\n\n", "*** ", "_&% ", "\r\n", "\n \n", "!?\t", "-")]
    encoder = WordEncoder(tokenizer_path(name))
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == library_ids(name, texts)


def test_tokenizers_without_special_tokens(tmp_path):
    with open(tokenizer_path(FILES[0]), encoding="utf-8") as f:
        spec = json.load(f) | {"added_tokens": []}
    path = tmp_path / "plain.json"
    path.write_text(json.dumps(spec), encoding="utf-8")
    assert [np.frombuffer(WordEncoder(str(path)).encode(t), "<u4").tolist() for t in TEXTS] == \
        [Tokenizer.from_file(str(path)).encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_library(spark, name):
    got = count_tokens(documents(spark, TEXTS, "n_tokens"), "text", tokenizer_path(name), 100).collect()
    sizes = list(map(len, library_ids(name, TEXTS)))
    assert [(r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in sorted(got, key=lambda r: r["doc_id"])] == \
        [(len((t or "").encode()), n, n > 100) for t, n in zip(TEXTS, sizes)]


def test_files_hold_all_ids_in_order(spark, scratch):
    path = os.path.join(scratch, "ids")
    write_token_files(documents(spark, TEXTS).repartition(5), "doc_id", "text", tokenizer_path(FILES[1]), path, 1)
    rows = sorted(read_token_files(spark, path).withColumn("crc", ids_crc32("ids")).collect(), key=lambda r: r["doc_id"])
    ids = [[*x, 1] for x in library_ids(FILES[1], TEXTS)]
    assert [r["ids"] for r in rows] == ids
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [r["crc"] for r in rows] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids]


def test_files_use_dictionaries_or_deltas_and_page_indexes(spark, scratch):
    path = os.path.join(scratch, "ids")
    write_token_files(documents(spark, TEXTS), "doc_id", "text", tokenizer_path(FILES[1]), path, 1)
    layouts = [pq.ParquetFile(f).metadata.row_group(0) for f in glob.glob(f"{path}/*.parquet")]
    columns = [group.column(i) for group in layouts if group.num_rows for i in range(group.num_columns)]
    assert columns and all(c.has_offset_index and c.has_column_index for c in columns)
    assert all({"RLE_DICTIONARY", "DELTA_BINARY_PACKED"} & set(c.encodings) for c in columns)


def test_files_of_an_empty_table(spark, scratch):
    path = os.path.join(scratch, "none")
    write_token_files(documents(spark, []), "doc_id", "text", tokenizer_path(FILES[1]), path, 1)
    assert read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("open_sequences", [1, 4, 64])
def test_packing_loses_nothing_and_pads_little(spark, open_sequences):
    docs = documents(spark, TEXTS, "offset").repartition(6)
    rows = pack_texts(docs, "doc_id", "text", tokenizer_path(FILES[0]), 0, 256, open_sequences).collect()
    for i, ids in enumerate(library_ids(FILES[0], TEXTS)):
        own = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == i)
        assert b"".join(x for _, x in own) == np.array([*ids, 0], "<u4").tobytes()
        assert [s for s, _ in own] == np.cumsum([0, *[len(x) // 4 for _, x in own]])[:-1].tolist()
        assert {r["doc_tokens"] for r in rows if r["doc_id"] == i} == {len(ids) + 1}
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    used = []
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *[n for _, n in pieces]])[:-1].tolist()
        used.append(sum(n for _, n in pieces))
    assert max(used) <= 256 and sum(u < 256 for u in used) <= 1


def test_packing_an_empty_table(spark):
    assert pack_texts(documents(spark, []), "doc_id", "text", tokenizer_path(FILES[0])).count() == 0
