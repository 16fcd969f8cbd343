"""Token counts by greedy longest match, in one pass over each word.

The vocabulary becomes a trie.  Each node knows where matching goes on when no
longer piece fits, and how many pieces that takes off; so a word's number of
pieces is found without trying again from earlier characters and without
building a piece.
"""

from __future__ import annotations

import functools
import json
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.llm.common import table
from episcope.llm.tokens import tokenizer_path

END = "</w>"
#: Words whose counts a worker remembers before it starts anew.
REMEMBERED = 500_000
#: Letters of the longest word that is remembered.
SHORT = 64


class PieceCounter:
    """Greedy longest-match piece counts over a vocabulary of strings.

    ``next`` maps (node, character) to a node; from ``fail[node]`` matching goes
    on after ``pops[node]`` pieces, -1 if the text read so far can't be split.
    """

    def __init__(self, pieces: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][char]
            whole[node] = True
        self.fail, self.pops = [-1] * len(whole), [0] * len(whole)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for char, node in self.next[parent].items():
                queue.append(node)
                if whole[node]:
                    self.fail[node], self.pops[node] = 0, 1
                    continue
                back, pops = self.fail[parent], self.pops[parent]
                while back != -1 and char not in self.next[back]:
                    pops += self.pops[back]
                    back = self.fail[back]
                if back != -1:
                    self.fail[node], self.pops[node] = self.next[back][char], pops

    def count(self, word: str) -> int:
        """Pieces of ``word``; 1, for an unknown word, if it can't be split."""
        following, fail, pops = self.next, self.fail, self.pops
        node = n = 0
        for char in word:
            while char not in following[node]:
                n += pops[node]
                node = fail[node]
                if node == -1:
                    return 1
            node = following[node][char]
        while node:
            n += pops[node]
            node = fail[node]
            if node == -1:
                return 1
        return n


def _byte_letters() -> dict[int, str]:
    """The letter by which the vocabulary writes each byte.

    Printable Latin-1 stands for itself; the other bytes take the letters from
    256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(rest)) for byte in range(256)}


@functools.lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    with open(path, encoding="utf-8") as file:
        return PieceCounter(list(json.load(file)["model"]["vocab"]))


def count_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row.

    Text is lower-cased and split at white space; each word, as UTF-8 bytes with
    an end mark, is cut greedily into the longest pieces of the vocabulary.
    Null, empty and blank text has no words and no tokens.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_path(tokenizer_dir, "word_bpe_49k.json")).count
        letters = str.maketrans({chr(byte): letter for byte, letter in _byte_letters().items()})
        known: dict[str, int] = {}
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").lower().split()
                total = 0
                for word in words:
                    n = known.get(word)
                    if n is None:
                        n = count(word.encode().decode("latin-1").translate(letters) + END)
                        if len(word) <= SHORT:
                            if len(known) >= REMEMBERED:
                                known.clear()
                            known[word] = n
                    total += n
                n_words.append(len(words))
                n_tokens.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                                             names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "doc_id long, n_words long, n_tokens long")


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_pieces(table(spark, folder, "documents"))
