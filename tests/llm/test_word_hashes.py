"""Word and shingle hashes agree with plain splitting."""

from __future__ import annotations

import re

import pyarrow as pa

from commerce_marts.llm import word_hashes as w


def test_equal_words_and_only_they_share_a_hash(monkeypatch):
    texts = ["Ab  cd\tab", None, "", " x", "é É ab cd", "abc d", "ab", "\n", "long " * 50 + "z" * 300]
    for slice_bytes in (1, 7, 1 << 20):
        monkeypatch.setattr(w, "SLICE_BYTES", slice_bytes)
        hashes, bounds = w.word_hashes(pa.array(texts))
        words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
        assert [b - a for a, b in zip(bounds, bounds[1:])] == [len(x) for x in words]
        flat = [x for row in words for x in row]
        assert len(set(flat)) == len(set(hashes.tolist())) == len(set(zip(flat, hashes.tolist())))


def test_sliced_columns_start_at_their_own_rows():
    column = pa.array(["zero", "one two", None, "three"])
    whole, _ = w.word_hashes(column)
    part, bounds = w.word_hashes(column.slice(1, 3))
    assert part.tolist() == whole[1:].tolist() and bounds.tolist() == [0, 2, 2, 3]


def test_shingles_of_short_texts():
    hashes, bounds = w.word_hashes(pa.array(["a b c d", "a b", "", "b c d"]))
    rows = [w.shingle_hashes(hashes[a:b], 3).tolist() for a, b in zip(bounds, bounds[1:])]
    assert [len(r) for r in rows] == [2, 1, 0, 1]
    assert rows[0][1] == rows[3][0] and rows[1][0] not in rows[0]
