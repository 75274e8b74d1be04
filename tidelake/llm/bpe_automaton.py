"""Byte-pair encoding and decoding with an automaton over tokens.

The automaton accepts exactly the token sequences that the merges produce. It starts with one state
that reads any byte, and each merge of ``a`` and ``b`` adds a gadget: wherever ``a`` and then ``b``
can be read, an arc ``ab`` leads past both, and after ``a`` the arc ``b`` is taken away. All arcs
with one label lead to one state, so a state is the last token read. The state after ``ab`` is a
copy of the one after ``b`` at that time, and ``ab`` may follow whatever ``a`` may follow. Gadgets
are kept as these differences, and rows of the transition table are filled in when first used.

A word is encoded by reading it through the automaton: every prefix has exactly one accepted token
sequence, hence one state. Decoding writes out the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import sys
from array import array
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidelake.llm.tables import corpus_table
from tidelake.llm.token_ids import MOST_PIECES, byte_characters, read_tokenizer

# Splits a text into words, numbers, other marks and white space, as byte-level tokenizers do.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class TokenAutomaton:
    """``merges`` are pairs of token ids with the id they make, in order; ``labels`` are bytes by id."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        self.labels = labels
        self.removed: dict[tuple[int, int], int] = {}
        self.made = {t: (0, t, t) for t, label in labels.items() if len(label) == 1}  # time, first, last part
        for time, (a, b, ab) in enumerate(merges, 1):
            self.removed[a, b] = time
            self.made[ab] = (time, a, b)
        self.follows: dict[tuple[int, int], bool] = {}
        #: A tree of labels: a node maps the next byte to the token that ends there, if any, and a node.
        self.tree: dict = {}
        for t in self.made:
            node = self.tree
            *start, last = labels[t]
            for byte in start:
                node = node.setdefault(byte, [None, {}])[1]
            node.setdefault(last, [None, {}])[0] = t

    def arc(self, state: int, token: int) -> bool:
        """Whether ``token`` can be read after ``state``."""
        known = self.follows.get((state, token))
        if known is None:
            known = self.follows[state, token] = self._expand(state, token)
        return known

    def _expand(self, state: int, token: int) -> bool:
        until, closed = sys.maxsize, False
        while True:
            gone = self.removed.get((state, token), sys.maxsize)
            if gone < until or closed and gone == until:
                return False
            (age, _, last), (token_age, first, _) = self.made[state], self.made[token]
            if not age and not token_age:
                return True
            # The younger of the two was copied when it was made, so look at its model at that time.
            if token_age >= age:
                until, closed, token = token_age, True, first
            else:
                until, closed, state = age, False, last

    def encode(self, word: bytes) -> list[int]:
        n = len(word)
        states: list[int | None] = [None] * (n + 1)
        came_from = [0] * (n + 1)
        for i in range(n):
            state, node = states[i], self.tree
            for j in range(i, n):
                step = node.get(word[j])
                if step is None:
                    break
                token, node = step
                if token is not None and states[j + 1] is None and (i == 0 or self.arc(state, token)):
                    states[j + 1], came_from[j + 1] = token, i
        ids = []
        while n:
            ids.append(states[n])
            n = came_from[n]
        return ids[::-1]


class Codec(dict):
    """Encodes and decodes texts; maps each word met to its ids as little-endian 32-bit integers."""

    def __init__(self, spec: str):
        super().__init__()
        file = json.loads(spec)
        vocabulary = file["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        labels = {i: bytes(map(byte_of.__getitem__, t)) for t, i in vocabulary.items() if t not in self.special}
        self.automaton = TokenAutomaton(labels, merges)
        self.labels = labels | {i: t.encode() for t, i in self.special.items()}
        self.special_text = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("I", self.automaton.encode(word.encode())).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > MOST_PIECES:
            self.clear()
        out, at = [], 0
        for found in self.special_text.finditer(text):
            out += map(self.__getitem__, WORDS.findall(text, at, found.start()) if at < found.start() else ())
            out.append(array("I", [self.special[found[0]]]).tobytes())
            at = found.end()
        return b"".join([*out, *map(self.__getitem__, WORDS.findall(text, at))])

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.labels.__getitem__, array("I", ids))).decode("utf-8", "replace")


def codec(spec: str) -> Codec:
    """The worker's own codec for this tokenizer, kept from one task to the next."""
    kept = vars(sys.modules["__main__"]).setdefault("codec_by_tokenizer", {})
    return kept.get(spec) or kept.setdefault(spec, Codec(spec))


def encoded_and_decoded(docs: DataFrame, spec: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every row.

    Null counts as empty; an empty text has no ids.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(spec)
        for texts in batches:
            rows = []
            for text in texts:
                ids = own.encode(text or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(own.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_codec(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of its decoded text."""
    return encoded_and_decoded(corpus_table(spark, folder, "documents"), read_tokenizer("byte_bpe_50k.json"))
