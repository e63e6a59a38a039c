"""Piece counts against plain greedy splitting and against the tokenizers library. Words are made up."""

from __future__ import annotations

import random

from tokenizers import Tokenizer, models, pre_tokenizers

from commerce_marts.llm.piece_counts import PieceCounter, count_pieces


def _greedy(word, starts, continuations):
    pieces, at = 0, 0
    while at < len(word):
        known = continuations if at else starts
        end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
        if end is None:
            return 1
        pieces, at = pieces + 1, end
    return pieces


def test_counts_equal_greedy_splitting():
    rng = random.Random(4)
    text = lambda most: "".join(rng.choice("abc") for _ in range(rng.randint(1, most)))
    for _ in range(150):
        starts, continuations = {text(4) for _ in range(6)}, {text(5) for _ in range(8)}
        counter = PieceCounter(starts, continuations)
        vocabulary = {w: i for i, w in enumerate(["[UNK]", *starts, *("##" + c for c in continuations)])}
        library = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=1000))
        library.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        for _ in range(60):
            word = text(12)
            assert counter.count(word) == _greedy(word, starts, continuations) == len(library.encode(word).ids)


def test_rows_without_text_and_long_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "ab abab x"), (4, "ab abab x"), (5, "ab " * 100_000), (None, "ab")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_pieces int")
    got = [tuple(r) for r in count_pieces(docs, ["ab"], ["ab"]).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 3, 4), (4, 3, 4), (5, 100_000, 100_000), (None, 1, 1)], key=str
    )
    assert count_pieces(docs.limit(0), ["ab"], []).count() == 0


def test_characters_outside_the_vocabulary_count_as_their_bytes():
    starts, continuations = {"▁", "▁ab"}, {"ab", "abb", "c"}
    counter = PieceCounter(starts, continuations, byte_pieces=True)
    assert [counter.count(w) for w in ("▁ab", "▁长城", "▁ab长ab", "▁abbc", "▁aab", "▁é" * 2)] == [1, 7, 5, 3, 3, 8]
    assert counter.count("▁" + "长" * 50_000) == 150_001
