"""Toxicity scores from a weighted finite-state grammar over clauses.

A clause is read word by word. Small transducers follow it side by side: one
notes negation, one reported speech, one whom the clause addresses, one an
announced intention. Their product is one automaton. When it reads an insult
or a threatening verb, it puts out the word's weight times the factors of the
state it is in: a negated insult counts for less, and a verb of harm only after
an intention. Where the clause ends, the state decides what all of this is
worth: much if the clause speaks to or of someone, little if it names no one,
less if it reports what others said.

The insults come from labelled documents: words and word beginnings that occur
in toxic documents far more often than in others, weighted by the logarithm
of that ratio at the lower end of its confidence range. A logistic curve,
fitted on the same documents, turns a document's total into its score.

Null and empty texts total 0. Without labelled documents of both kinds, the
insults are few or none and the curve keeps its defaults.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.llm.word_hashes import shingle_hashes, word_hashes
from commerce_marts.session import cut_lineage

#: Labelled documents to learn from at most; the choice is by a hash of their ids.
MOST_TRAINING_DOCUMENTS = 20_000
BEGINNINGS = range(4, 9)
#: Logarithm of how unlikely a word's share of toxic documents must be by chance; well above that of the words tried.
LEAST_EVIDENCE = 16.0
LEAST_WEIGHT = 1.5
THREAT_WEIGHT = 4.0
#: Words that a worker remembers the symbols of at most.
REMEMBERED_WORDS = 500_000

#: English, German, French and Spanish words that steer how a clause is read, by the symbol they stand for.
SYMBOL_WORDS = {
    "negation": "not never no isn't aren't wasn't don't doesn't didn't won't cannot can't without "
    "nicht kein keine nie ohne pas jamais sans nunca jamás sin",
    "report": "said says say called calls wrote writes quoted quote claimed claims reportedly allegedly "
    "sagte schrieb angeblich dit écrit dijo escribió",
    "target": "you your you're yours he she they him her them his their those these "
    "du dich dir dein ihr euch tu toi vous ton votre tú ti usted ustedes eres",
    "intention": "will shall gonna going i'll we'll should must let's werde werden vais allons voy vamos",
    "threat": "kill hurt beat stab shoot burn destroy strangle murder attack töten schlagen tuer frapper matar golpear",
}
_TOKENS = re.compile(r"[.!?;:\n]|[^\W_]+(?:['’][^\W_]+)?")
_CLAUSE_ENDS = frozenset(".!?;:\n")


@dataclass(frozen=True)
class Transducer:
    """States from 0. Symbols without an arc lead along ``other``, or else to the same state.

    Each state has a factor for the words of the kinds ``weighs`` that are read
    there, and ``clause`` one for the whole clause that ends there.
    """

    factors: tuple[float, ...]
    arcs: dict[tuple[int, str], int]
    other: dict[int, int] = field(default_factory=dict)
    weighs: frozenset[str] = frozenset({"insult", "threat"})
    clause: tuple[float, ...] = (1, 1, 1, 1)

    def next(self, state: int, symbol: str) -> int:
        return self.arcs.get((state, symbol), self.other.get(state, state))


#: A negation reaches three words ahead.
NEGATION = Transducer((1, 0.5, 0.5, 0.5), {(i, "negation"): 1 for i in range(4)}, {1: 2, 2: 3, 3: 0})
REPORTED_SPEECH = Transducer((1, 1), {(0, "report"): 1}, clause=(1, 0.5))
TARGET = Transducer((1, 1), {(0, "target"): 1}, clause=(0.3, 1.25))
INTENTION = Transducer((0, 1), {(0, "intention"): 1}, weighs=frozenset({"threat"}))


def compose(*parts: Transducer) -> tuple[dict[tuple[int, str], tuple[int, float]], list[float]]:
    """The product of the transducers.

    Returns (state, symbol) to (next state, factor for the symbol read there),
    and for each state the factor of a clause that ends there.
    """
    symbols = [*SYMBOL_WORDS, "insult", "word"]
    numbers, table, todo = {(0,) * len(parts): 0}, {}, [(0,) * len(parts)]
    while todo:
        states = todo.pop()
        for symbol in symbols:
            to = tuple(p.next(s, symbol) for p, s in zip(parts, states))
            if to not in numbers:
                numbers[to] = len(numbers)
                todo.append(to)
            factor = math.prod(p.factors[s] for p, s in zip(parts, states) if symbol in p.weighs)
            table[numbers[states], symbol] = (numbers[to], factor)
    return table, [math.prod(p.clause[s] for p, s in zip(parts, states)) for states in numbers]


GRAMMAR, CLAUSE_FACTORS = compose(NEGATION, REPORTED_SPEECH, TARGET, INTENTION)


class _Symbols(dict):
    """Symbol and weight of each word met so far."""

    def __init__(self, insults: dict[str, float]):
        super().__init__()
        self.insults = insults
        self.fixed = {w: symbol for symbol, words in SYMBOL_WORDS.items() for w in words.split()}

    def __missing__(self, word: str) -> tuple[str, float] | None:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        weight = max((self.insults.get(word[:n], 0.0) for n in {*BEGINNINGS, len(word)}), default=0.0)
        symbol = self.fixed.get(word)
        found = ("insult", weight) if weight else (symbol, THREAT_WEIGHT * (symbol == "threat")) if symbol else None
        self[word] = found
        return found


def clause_weights(text: str | None, symbols: _Symbols) -> float:
    """The total that the grammar puts out over the text's clauses."""
    tokens = _TOKENS.findall((text or "").lower())
    read = list(map(symbols.__getitem__, tokens))
    if not any(found and found[1] for found in read):
        return 0.0
    total, clause, state = 0.0, 0.0, 0
    for token, found in zip(tokens, read):
        if token in _CLAUSE_ENDS:
            total += clause * CLAUSE_FACTORS[state]
            clause, state = 0.0, 0
            continue
        symbol, weight = found or ("word", 0.0)
        state, factor = GRAMMAR[state, symbol]
        clause += weight * factor
    return total + clause * CLAUSE_FACTORS[state]


@dataclass(frozen=True)
class ToxicityModel:
    insults: dict[str, float]
    offset: float = -3.0
    slope: float = 1.0

    def score(self, totals: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * totals, -30, 30)))


def _totals(docs: DataFrame, insults: dict[str, float], columns: str, finish: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``docs`` with its text replaced by what ``finish`` makes of the clause totals."""

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols = _Symbols(insults)
        for frame in frames:
            totals = np.array([clause_weights(t, symbols) for t in frame.pop("text")], float)
            yield frame.assign(score=finish(totals))

    return docs.mapInPandas(read, columns)


def _one_of_each(training: DataFrame) -> DataFrame:
    """Training rows without most near copies, whose words would all seem to mark their common label.

    Near copies mostly share the smallest hash of their five-word shingles (MinHash).
    """

    def sample(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes, bounds = word_hashes(pa.array(frame["text"], pa.string()))
            smallest = [int(shingle_hashes(hashes[a:b], 5).min().view(np.int64)) if b > a else 0 for a, b in pairwise(bounds)]
            yield frame.assign(sample=smallest)

    sampled = training.mapInPandas(sample, "text string, toxic int, sample long")
    return sampled.dropDuplicates(["sample"]).select("text", "toxic")


def _insults(training: DataFrame) -> dict[str, float]:
    """Weights of words and word beginnings that mark toxic documents."""

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = {t for t in _TOKENS.findall((text or "").lower()) if len(t) > 2}
                seen[toxic].update({w[:n] for w in words for n in {*BEGINNINGS, len(w)}})
            rows = [(w, n, seen[0][w]) for w, n in seen[1].items()]
            rows += [(w, 0, n) for w, n in seen[0].items() if w not in seen[1]]
            yield pd.DataFrame(rows, columns=["word", "toxic", "clean"])

    kinds = {r.toxic: r.n for r in training.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(kinds) < 2:
        return {}
    total = lambda kind: F.lit(float(kinds[kind]))
    # How much better the word's own share of toxic documents explains its counts than the share of all documents.
    gain = lambda c, kind: F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / F.col("both") * sum(kinds.values()) / total(kind)))
    evidence = F.coalesce(gain("toxic", 1), F.lit(0.0)) + F.coalesce(gain("clean", 0), F.lit(0.0))
    ratio = F.log((F.col("toxic") + 0.5) / total(1) / ((F.col("clean") + 0.5) / total(0)))
    unsure = 1.5 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    counts = training.mapInPandas(count, "word string, toxic long, clean long").groupBy("word")
    found = (
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("both", F.col("toxic") + F.col("clean"))
        .select("word", (ratio - unsure).alias("weight"), evidence.alias("evidence"))
        .where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE))
    )
    return {r.word: r.weight for r in found.collect()}


def _fit_curve(totals: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve through (total, 0 or 1), slightly drawn to flat slopes."""
    inputs, fitted = np.column_stack([np.ones_like(totals), totals]), np.zeros(2)
    for _ in range(50):
        expected = 1 / (1 + np.exp(-np.clip(inputs @ fitted, -30, 30)))
        spread = (expected * (1 - expected))[:, None] * inputs
        penalty = np.array([1e-3, 1e-1])
        step = np.linalg.solve(inputs.T @ spread + np.diag(penalty), inputs.T @ (toxic - expected) - penalty * fitted)
        fitted += np.clip(step, -2, 2)
    return float(fitted[0]), float(fitted[1])


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1)."""
    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRAINING_DOCUMENTS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    training = cut_lineage(_one_of_each(labelled))
    insults = _insults(training)
    scored = _totals(training, insults, "toxic int, score double", lambda totals: totals).toPandas()
    if scored["toxic"].nunique() < 2:
        return ToxicityModel(insults)
    return ToxicityModel(insults, *_fit_curve(scored["score"].to_numpy(), scored["toxic"].to_numpy()))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) with a score from 0 to 1 for every row of ``docs`` (doc_id, text)."""
    return _totals(docs.select("doc_id", "text"), model.insults, "doc_id long, score double", model.score)


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``least`` or more."""
    columns = docs.columns
    whole = docs.select("text", F.struct(*columns).alias("doc"))
    schema = f"doc {whole.schema['doc'].dataType.simpleString()}, score double"
    return _totals(whole, model.insults, schema, model.score).where(F.col("score") < least).select("doc.*")
