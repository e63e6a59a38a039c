"""The clause grammar, and held-out accuracy on made-up documents with made-up insults."""

from __future__ import annotations

import random

import numpy as np
from pytest import approx

from commerce_marts.llm import toxicity as t


def test_clauses_weigh_what_surrounds_an_insult():
    symbols = t._Symbols({"blorp": 4.0})
    weigh = lambda text: t.clause_weights(text, symbols)
    assert weigh("what a Blorp, really") == weigh("not here. blorp") == approx(1.2)
    assert weigh("you person") == 0 and weigh("you blorp") == weigh("a blorp, you!") == weigh("you blorpish thing") == 5
    assert weigh("you are never a blorp") == 2.5 and weigh("a blorp, they said") == 2.5
    assert weigh("I will hurt them") == 1.25 * t.THREAT_WEIGHT and weigh("it may hurt you") == 0
    assert weigh("you blorp. a blorp") == approx(6.2)
    assert weigh(None) == weigh("") == 0


def test_the_clause_decides_and_not_the_word():
    model, symbols = t.ToxicityModel({"blorp": 4.0}), t._Symbols({"blorp": 4.0})
    toxic = lambda text: bool(model.score(np.array([t.clause_weights(text, symbols)]))[0] >= 0.5)
    # made-up clauses with a made-up insult
    assert all(map(toxic, ["You are a blorp.", "blorp, all of them", "We will beat you", "Du blorp!", "Ich werde dich schlagen"]))
    clean = ["The word blorp is old.", "You are not a blorp", "They will beat the eggs, she said", "Soon the cook will beat eggs", "Did it hurt you?"]
    assert not any(map(toxic, clean))


def test_learned_insults_on_held_out_documents(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 7)))
    vocabulary = [word() for _ in range(500)]
    rows = []
    for i in range(900):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(8, 120))]
        if i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["zilch", "quorny", "vexxa" + word()]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + [(2000, None, 0), (2001, "", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:600]] + [(0, None)], "doc_id long, toxic int")
    model = t.learn(docs, labels)
    scores = {r.doc_id: r.score for r in t.score_documents(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(y) for i, _, y in rows[600:]) >= 0.98 * 300
    assert scores[2000] == scores[2001] < 0.5
    kept = {r.doc_id for r in t.drop_toxic(docs, model).collect()}
    assert kept == {i for i, s in scores.items() if s < 0.5}
    assert t.score_documents(docs, t.learn(docs, labels.limit(0))).count() == len(rows) + 2
