"""Repeated passages against a plain pass in document order. All texts are made up."""

from __future__ import annotations

import random

from commerce_marts.llm.line_duplicates import drop_repeated_passages


def _expected(rows):
    seen, result = {}, {}
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        covered = set()
        for at in range(len(filled) - 2):
            places = filled[at : at + 3]
            window = tuple(lines[i].strip() for i in places)
            if seen.setdefault(window, (doc_id, at)) != (doc_id, at):
                covered.update(places)
        kept = "\n".join(line for i, line in enumerate(lines) if i not in covered)
        result[doc_id] = (kept if covered else text, len(covered))
    return result


def test_later_occurrences_go(spark):
    rng = random.Random(6)
    passage = lambda: [f"line {rng.randrange(60)}" for _ in range(rng.randint(1, 9))]
    known = [passage() for _ in range(12)]
    rows = [(i, "\n".join(line for _ in range(4) for line in [*rng.choice(known), rng.choice(["", " own", "x"])])) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "one\ntwo"), (103, "one\ntwo"), (104, "same\n" * 20_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, starts string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_passages(docs).collect()}
    assert got == _expected(rows)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc"), (2, " a\nb \nc\nd")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in drop_repeated_passages(docs).collect())
    assert got == [(0, "a\nb\nc"), (1, "a\nb\nc"), (1, "a\nb\nc"), (2, "d")]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_long_passages_on_few_lines(spark):
    long = " ".join(f"Sentence {i} of a passage that is long enough to count on its own." for i in range(4))
    rows = [
        (1, long),
        (2, long),
        (3, f"Another start. {long} Another end."),
        (4, f"First line\n{long}\n\nlast line "),
        (5, "One. Two. Three. Four."),
        (6, "One. Two. Three. Four."),
        (7, "长" * 120 + "。" + "文" * 120 + "。"),
        (8, "新。" + "长" * 120 + "。" + "文" * 120 + "。尾"),
    ]
    got = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {
        1: (long, 0),
        2: ("", 1),
        3: ("Another start. Another end.", 1),
        4: ("First line\n\nlast line ", 1),
        5: (rows[4][1], 0),
        6: (rows[5][1], 0),
        7: (rows[6][1], 0),
        8: ("新。尾", 1),
    }
