"""Leaked benchmark items: exact distances, recall on edited items, and clean documents. All texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa

from commerce_marts.llm import decontamination as d


def _edits(item, passage):
    best = previous = list(range(len(item) + 1))
    lowest = previous[-1]
    for word in passage:
        row = [0]
        for i, own in enumerate(item):
            row.append(min(previous[i] + (own != word), previous[i + 1] + 1, row[i] + 1))
        previous, lowest = row, min(lowest, row[-1])
    return lowest


def test_distance_to_the_best_passage():
    rng = random.Random(2)
    for _ in range(300):
        item = [rng.randrange(5) for _ in range(rng.randint(1, 90))]
        passage = [rng.randrange(5) for _ in range(rng.randint(0, 120))]
        assert d.least_edits(item, passage) == _edits(item, passage)


def _changed(rng, words, edits, vocabulary):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = rng.choice([[], [rng.choice(vocabulary)]])
    return words


def test_recall_of_edited_items():
    rng = random.Random(3)
    vocabulary = ["the", "of", "and"] * 60 + [f"word{i}" for i in range(900)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [text(rng.randint(12, 70)) for _ in range(150)]
    index = d.ItemIndex(list(range(150)), pa.array([" ".join(i) for i in items]), edited=20)
    planted = [_changed(rng, item, rng.randint(0, len(item) // 5), vocabulary) for item in items]
    texts = [" ".join(text(80) + p + text(80)) for p in planted]
    found = index.find(pa.array(texts))
    held = {(i, i) for i, t in enumerate(texts) if _edits(items[i], t.split()) <= len(items[i]) // 5}
    assert len(held) > 140 and len(held & set(found)) >= 0.97 * len(held)
    assert all(edits == _edits(items[item], texts[row].split()) for (row, item), edits in found.items())


def test_only_documents_with_leaks_go(spark):
    item = "Which of these rivers, if any, flows north through the old harbour town?"
    rows = [
        (1, "Intro. " + item.upper() + " Outro."), (2, "which of these rivers if any flows NORTH through that old harbour town"),
        (3, "Which of these rivers is long? The harbour town is old."), (4, None), (5, ""), (None, "no id"), (1, "Intro. " + item.upper() + " Outro."),
        (6, "filler words " * 20_000 + item),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    assert {tuple(r) for r in d.leaked_items(docs, benchmark).collect()} == {(1, 7, 0), (2, 7, 1), (6, 7, 0)}
    assert sorted(r.doc_id or 0 for r in d.drop_contaminated(docs, benchmark).collect()) == [0, 3, 4, 5]
    assert d.leaked_items(docs, benchmark.limit(0)).count() == d.leaked_items(docs.limit(0), benchmark).count() == 0


def test_items_that_share_an_id_and_texts_without_blanks():
    items = ["which river flows north through the harbour", "name the tallest tower of the old town", "哪条河流向北穿过古老的港口城市"]
    index = d.ItemIndex([1, 1, 2], pa.array(items), edited=20)
    texts = [f"before {items[0]} after", f"before {items[1]} after", f"前文{items[2]}后文", "哪条河流向北穿过古老的海口城市", "古老的城市"]
    assert index.find(pa.array(texts)) == {(0, 1): 0, (1, 1): 0, (2, 2): 0, (3, 2): 1}


def test_short_items_are_found_word_for_word(spark):
    docs = [(1, "The answer: Forty-two, OF course."), (2, "forty, course two"), (3, "forty"), (4, "two of"), (5, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "forty two"), (8, "Two of course!"), (9, "forty"), (10, "?")], "item_id long, text string")
    found = {tuple(r) for r in d.leaked_items(docs, benchmark).collect()}
    assert found == {(1, 7, 0), (1, 8, 0), (1, 9, 0), (2, 9, 0), (3, 9, 0)}
    assert d.drop_contaminated(docs, benchmark).count() == 5
