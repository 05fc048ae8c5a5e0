"""Exact round trips of coded token ids and of token files."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollstats.llm.context_coder import BLOCK_IDS, decode_ids, encode_ids
from rollstats.llm.token_files import read_token_files, write_token_files


def test_ids_survive_coding():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 65536, 300)
    cases = [
        np.zeros(0, int), np.zeros(1, int), np.full(9000, 65535), rng.integers(0, 65536, 10_000),
        words[np.minimum(rng.zipf(1.3, 50_000) - 1, 299)], np.tile(words, 40),
    ]
    for ids in cases:
        payload, sizes, checksums = encode_ids(ids)
        assert (decode_ids(payload, sizes, checksums, len(ids)) == ids).all()
    assert len(payload) < len(ids) / 2


def test_blocks_are_read_alone():
    ids = np.random.default_rng(4).zipf(1.2, 3 * BLOCK_IDS + 50) % 60_000
    payload, sizes, checksums = encode_ids(ids)
    ends = np.cumsum(sizes) * 2
    for block in (1, 3):
        part = ids[block * BLOCK_IDS : (block + 1) * BLOCK_IDS]
        alone = payload[ends[block - 1] : ends[block]]
        assert (decode_ids(alone, sizes[block : block + 1], checksums[block : block + 1], len(part)) == part).all()


def test_damage_is_noticed():
    payload, sizes, checksums = encode_ids(np.arange(5000))
    with pytest.raises(ValueError):
        decode_ids(payload[:-3000] + bytes([payload[-3000] ^ 1]) + payload[-2999:], sizes, checksums, 5000)


def test_token_files_round_trip(spark, tmp_path):
    source = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    coder = Tokenizer.from_str(source)
    texts = {5: "Plain words here", 3: None, 9: "", 1: "é 😀 <|x|> " * 3000, **{i: f"number {i}" for i in range(20, 200)}}
    rows = [(i, t, "clash", "clash") for i, t in texts.items()] + [(5, texts[5], "", "")]
    path = str(tmp_path / "files")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, file string, ids string").repartition(5), source, path)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    start = 0
    for r, (i, t) in zip(got, sorted(((i, t or "") for i, t, *_ in rows)), strict=True):
        ids = np.array([*coder.encode(t, add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        assert (r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) == (i, start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), source, path + "-none")
    assert read_token_files(spark, path + "-none").count() == 0
