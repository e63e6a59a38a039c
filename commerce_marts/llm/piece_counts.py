"""Count the word pieces of texts without building the pieces.

A word is split greedily: the longest vocabulary entry that starts it, then
the longest that continues it, and so on. Instead of starting over after each
piece, an automaton reads every character once. Its states are the nodes of
a trie of the vocabulary. Where no longer entry is possible, a failure link
leads to the node for what is left after the pieces that are certain by then,
and the link knows how many pieces it popped.

If the vocabulary has a piece for each byte, a character that it does not cover
counts as its UTF-8 bytes, and the rest of the word is split as usual. Without
byte pieces, a word that the vocabulary cannot cover counts as one unknown
piece. Null and empty texts have no pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose counts a worker remembers at most.
REMEMBERED_WORDS = 500_000
#: Vocabularies above this size do not fit the tasks' shared copy.
MOST_PIECES = 1_000_000
#: SentencePiece's mark at the start of a word.
WORD_START = "▁"
_STUCK = -1


class PieceCounter:
    """Greedy longest-match piece counts for a vocabulary of word starts and continuations."""

    def __init__(self, starts: Iterable[str], continuations: Iterable[str], byte_pieces: bool = False):
        self.byte_pieces = byte_pieces
        # Node 0 begins words, node 1 begins all later pieces.
        self.next: list[dict[str, int]] = [{}, {}]
        ends = [self._add(0, piece) for piece in starts if piece], [self._add(1, piece) for piece in continuations if piece]
        self.ends = {node for side in ends for node in side}
        self._link(self.ends)

    def _add(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self.next[node]:
                self.next[node][char] = len(self.next)
                self.next.append({})
            node = self.next[node][char]
        return node

    def _link(self, ends: set[int]) -> None:
        """Set each node's failure node and the pieces popped on the way there, nearest nodes first."""
        self.fail, self.popped = [_STUCK] * len(self.next), [0] * len(self.next)
        todo = deque((0, 1))
        while todo:
            node = todo.popleft()
            for char, child in self.next[node].items():
                todo.append(child)
                if child in ends:
                    self.fail[child], self.popped[child] = 1, 1
                    continue
                back, popped = self.fail[node], self.popped[node]
                while back != _STUCK and char not in self.next[back]:
                    popped += self.popped[back]
                    back = self.fail[back]
                if back != _STUCK:
                    self.fail[child], self.popped[child] = self.next[back][char], popped

    def count(self, word: str) -> int:
        """Pieces of one word."""
        node, pieces = 0, 0
        for char in word:
            while char not in self.next[node]:
                pieces += self.popped[node]
                node = self.fail[node]
                if node == _STUCK:
                    return self._count_with_bytes(word) if self.byte_pieces else 1
            node = self.next[node][char]
        while node != 1:
            pieces += self.popped[node]
            node = self.fail[node]
            if node == _STUCK:
                return self._count_with_bytes(word) if self.byte_pieces else int(bool(word))
        return pieces

    def _count_with_bytes(self, word: str) -> int:
        """Pieces of a word that the vocabulary does not cover, looked for one after the other."""
        at, pieces = 0, 0
        while at < len(word):
            node, end = int(at > 0), at
            for i in range(at, len(word)):
                node = self.next[node].get(word[i], _STUCK)
                if node == _STUCK:
                    break
                if node in self.ends:
                    end = i + 1
            pieces += 1 if end > at else len(word[at].encode("utf-8", "surrogatepass"))
            at = max(end, at + 1)
        return pieces


class _Remembered(dict):
    def __init__(self, counter: PieceCounter, word_start: str):
        super().__init__()
        self.counter, self.word_start = counter, word_start

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = pieces = self.counter.count(self.word_start + word)
        return pieces


def read_vocabulary(path: str) -> tuple[list[str], list[str], bool]:
    """Word starts, marked by ``WORD_START``, and continuations of a SentencePiece model file, and whether it has byte pieces.

    Its control and byte pieces are not among the continuations.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in usual]
    if len(pieces) > MOST_PIECES:
        raise ValueError(f"{len(pieces)} pieces; at most {MOST_PIECES} can be shared with every task")
    has_bytes = any(map(model.is_byte, range(model.get_piece_size())))
    return [p for p in pieces if p.startswith(WORD_START)], [p for p in pieces if not p.startswith(WORD_START)], has_bytes


def count_pieces(
    docs: DataFrame, starts: list[str], continuations: list[str], byte_pieces: bool = False, word_start: str = ""
) -> DataFrame:
    """(doc_id, n_words, n_pieces) for every row of ``docs`` (doc_id, text).

    Words are parted by white space; ``word_start`` is put before each.
    """

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _Remembered(PieceCounter(starts, continuations, byte_pieces), word_start)
        for frame in frames:
            counts = []
            for text in frame["text"]:
                words = (text or "").split()
                counts.append((len(words), sum(map(pieces.__getitem__, words))))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": [c[0] for c in counts], "n_pieces": [c[1] for c in counts]})

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(count, "doc_id long, n_words long, n_pieces long")
