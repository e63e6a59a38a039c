"""Token alignment against a plain walk over each text's boundaries. All texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from commerce_marts.llm import token_alignment

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = [
    None, "", " ", "a", "The cat sat.", "The cat sat.", "the cats sat on 1234567 mats", "  two  spaces  ", "line\n\n  break\t",
    "<|endoftext|> and </s> are plain text", "Ünïcödé ﬁ ① 日本語 🙂🙂", "\x00 \x1c", "▁ a ▁▁b", "=-" * 3000, "x -= " * 900, "word " * 5000,
]


def _groups(text):
    """Groups as (A ids, B ids), found by walking along the byte offsets."""
    a, b = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    a.encode_special_tokens = True
    pieces = b.encode(text or "")
    if not text:
        return []
    raw = b"".join(bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in pieces)
    if raw != (" " + text).encode():
        return []
    ends_b, at = {}, 0
    for n, i in enumerate(pieces):
        at += 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
        ends_b[at] = n + 1
    ids = a.encode(" " + text, add_special_tokens=False).ids
    groups, at, from_a, from_b = [], 0, 0, 0
    for n, i in enumerate(ids):
        at += len(a.id_to_token(i))  # one character of a token stands for one byte
        if at in ends_b:
            groups.append((ids[from_a : n + 1], pieces[from_b : ends_b[at]]))
            from_a, from_b = n + 1, ends_b[at]
    return groups


@pytest.fixture(scope="module")
def expected():
    groups = [_groups(t) for t in TEXTS]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    documents = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    rows = {}
    for i, (g, found) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        best = sum(n for (a, b), n in found.items() if documents[a, b] == highest[a])
        total = sum(n * documents[pair] for pair, n in found.items())
        rows[i] = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), found.total(), written, best, total)
    return rows


@pytest.mark.parametrize("batch_characters, stretch, large_group", [(8_000_000, 256, 4096), (40, 3, 2)])
def test_alignment_and_counts_match_a_plain_walk(spark, monkeypatch, expected, batch_characters, stretch, large_group):
    monkeypatch.setattr(token_alignment, "BATCH_CHARACTERS", batch_characters)
    monkeypatch.setattr(token_alignment, "STRETCH", stretch)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", large_group)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, batch long").repartition(3)
    out = token_alignment.with_link_counts(token_alignment.aligned(docs, BYTE_FILE, PIECE_FILE), PIECE_FILE)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in out.collect()}
    assert got == expected


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.with_link_counts(token_alignment.aligned(empty, BYTE_FILE, PIECE_FILE), PIECE_FILE).count() == 0


@pytest.mark.parametrize("stretch", [1, 2, 7])
def test_common_cuts_of_random_boundaries(monkeypatch, stretch):
    monkeypatch.setattr(token_alignment, "STRETCH", stretch)
    rng = random.Random(stretch)
    for _ in range(200):
        ends = sorted(rng.sample(range(1, 60), rng.randint(1, 5)))
        a, b = (np.array(sorted({*ends, *rng.sample(range(1, ends[-1] + 1), min(ends[-1], 20))})) for _ in range(2))
        cuts_a, cuts_b = token_alignment.common_cuts(a, b, np.array(ends))
        shared = np.intersect1d(a, b)
        assert a[cuts_a - 1].tolist() == b[cuts_b - 1].tolist() == shared.tolist()
