"""Packed windows against whole-text tokenization, on made-up documents."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import packing

SCHEMA = "doc_id bigint, text string, length int, ids string"
ODD = [None, "", " ", "a  b", " a", "it's 3 o'clock\n\n now", "x<|endoftext|> y <|endoftext|>", "é ü  z \x1c q",
       "日本 語", "a" * 3000, "\U0001f600 " * 50, "tail ", "\t tab"]


def made_up(count, longest):
    draw = random.Random(count)
    vocabulary = ["the", "flight", "délai", "x1", "'s", "don't", "(a)", "2008", "\n", "  "]
    return ODD + [" ".join(draw.choices(vocabulary, k=int(longest ** draw.random()))) for _ in range(count)]


def check(spark, texts, parts, size=256, **options):
    """Puts the windows together again; gives their lengths and the number of pieces."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(parts)
    pieces = packing.pack(docs, size, **options).collect()
    by_doc, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        own = ids[p.doc_id]
        assert p.doc_tokens == len(own) and p.length > 0
        assert p.ids_crc32 == crc32(np.array(own[p.start:p.start + p.length], "<u4").tobytes())
        by_doc[p.doc_id].append((p.start, p.length))
        windows[p.sequence_id].append((p.offset, p.length))
    assert len(by_doc) == len(texts)
    ends = {k: sum(n for _, n in spans) for k, spans in (*by_doc.items(), *((("w", k), w) for k, w in windows.items()))}
    for key, spans in (*by_doc.items(), *((("w", k), w) for k, w in windows.items())):
        spans.sort()
        assert [s for s, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert isinstance(key, tuple) or ends[key] == len(ids[key])
    return [ends["w", k] for k in windows], len(pieces)


@pytest.mark.parametrize("parts, open_windows", [(1, 64), (5, 4), (40, 64)])
def test_every_token_lies_in_one_window(spark, monkeypatch, parts, open_windows):
    monkeypatch.setattr(packing, "MERGED_TOKENS", 20_000)
    lengths, _ = check(spark, made_up(500, 2000), parts, open_windows=open_windows)
    padding = sum(256 - n for n in lengths if n & (n - 1))
    assert max(lengths) <= 256 and padding < 0.02 * sum(lengths)


def test_most_documents_stay_whole(spark):
    texts = made_up(3000, 200)
    lengths, pieces = check(spark, texts, 2)
    assert len(lengths) > 200 and pieces < 1.1 * len(texts)


def test_documents_too_large_to_share_a_window_are_cut(spark):
    lengths, _ = check(spark, ["the " * 150] * 300, 2, open_windows=4)
    assert sum(lengths) > 0.9 * 256 * sum(n > 128 for n in lengths)


def test_no_documents_and_missing_ids(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA)).isEmpty()
    found = packing.pack(spark.createDataFrame([(None, "a b", 1, ""), (None, None, 1, "")], SCHEMA)).collect()
    assert sorted((p.doc_id, p.doc_tokens, p.length) for p in found) == [(None, 1, 1), (None, 3, 3)] or len(found) > 2
    assert sum(p.length for p in found) == 4
