"""Packing against whole-text encoding and against filling one sequence after the other. All texts are made up for the test."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from commerce_marts.llm import packing

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD_TEXTS = [
    None, "", " \n\t", "a \n\n  b", "\x1c!\x1c a !\x1c\x1c", "Σας ΟΔΟΣ Σ", "é ́x <|startoftext|> <|endoftext|>",
    "　a　b\xa0 c \xa0d", "don't 's x's 's", "ﬁ ① ﷺ", "\x00a \x00", "a\x85b \x85 c", "日本語 の テキスト 12", "same", "same",
    "ΟΔΟΣ, e\u0301. e.\u0301 x=\u0338y isn't. 12,5-'s a_b <|startoftext|>. ½! ²# 五% a\u200d?", "x" * 30_000,
]


def _one_after_the_other(lengths, capacity):
    """Best-two-fit as described, one sequence at a time, with lists; returns the fillings."""
    left, sequences = sorted(lengths, reverse=True), []
    while left:
        bin_, gap = [], capacity
        for x in list(left):
            if x <= gap:
                bin_.append(x)
                left.remove(x)
                gap -= x
        room = gap + min(bin_)
        pairs = [(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1 :] if min(bin_) < a + b <= room]
        if gap and pairs:
            best = max(p[0] for p in pairs)
            a, b = min((sorted(p[1:]) for p in pairs if p[0] == best))
            left.append(min(bin_))
            bin_.remove(min(bin_))
            for x in (a, b):
                bin_.append(x)
                left.remove(x)
            left.sort(reverse=True)
        sequences.append(sorted(bin_))
    return sequences


@pytest.mark.parametrize("seed", range(12))
def test_fillings_equal_filling_one_sequence_after_the_other(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([rng.randint(1, 20), rng.randint(5, 9)]) for _ in range(rng.randint(1, 120))]
    expected = _one_after_the_other(lengths, 20)
    got = []
    for taken, times in packing.fillings(np.bincount(lengths, minlength=21), 20):
        got += [sorted(x for x, n in taken.items() for _ in range(n))] * times
    assert got == expected


def test_two_pieces_replace_the_smallest():
    # 12 + 6 leaves a gap of 2; 5 + 3 fill the room of 8 that the 6 leaves.
    fillings = list(packing.fillings(np.bincount([12, 6, 5, 3], minlength=21), 20))
    assert fillings == [({12: 1, 5: 1, 3: 1}, 1), ({6: 1}, 1)]


@pytest.mark.parametrize("file", [WORD_FILE, BYTE_FILE])
def test_pieces_hold_the_ids_of_whole_texts(spark, file):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, piece string")
    whole = Tokenizer.from_file(file)
    got = {}
    for r in packing.tokenized_pieces(docs, file, length=64).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.length) == (len(got.setdefault(r.doc_id, [])), len(ids)) and r.piece == r.start // 64
        got[r.doc_id] += ids
    assert got == {i: whole.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(ODD_TEXTS)}


@pytest.mark.parametrize("block_pieces", [150, 1_000_000])
def test_sequences_are_gapless_and_few(spark, monkeypatch, block_pieces):
    monkeypatch.setattr(packing, "BLOCK_PIECES", block_pieces)
    rng = random.Random(3)
    rows = [(2**60 + i, 0, min(64, int(rng.expovariate(1 / 20)) + 1), "kept", "gone") for i in range(600)] + [(None, 0, 5, "kept", "gone")] * 2
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length int, note string, offset string")
    out = packing.packed(pieces, 64).collect()
    assert sorted((r.doc_id or 0, r.length, r.note) for r in out) == sorted((i or 0, n, note) for i, _, n, note, _ in rows)
    sequences = {}
    for r in out:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    blocks = math.ceil(len(rows) / block_pieces)
    assert len(sequences) <= math.ceil(sum(r[2] for r in rows) / 64) + blocks
    assert packing.packed(pieces.limit(0), 64).count() == 0
