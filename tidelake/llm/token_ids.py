"""Token ids of whole texts, with the ids of words met before kept in memory.

Encoding is the costly part of tokenization, and most words recur. Both tokenizers served here
never merge across a space between two words, so a text is cut there and each piece is encoded
once per worker. Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array

from tokenizers import Tokenizer

# One or two Latin words with a line break between, each perhaps followed by ASCII marks. Apostrophes
# are left out, as they begin contractions.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)(?:\n([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*))?")
LONE_SPACE = re.compile(r"(?<! ) (?! )")
MOST_PIECES = 1_000_000


def byte_characters() -> list[str]:
    """The printable character that byte-level tokenizers write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(spec: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


SPACE, LINE_BREAK = byte_characters()[32], byte_characters()[10]


class PieceIds(dict):
    """Ids of each piece between two spaces, encoded when first asked for."""

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = load_tokenizer(spec)
        self.model = self.tokenizer.model
        splits = json.loads(spec)["pre_tokenizer"]
        #: Word tokenizers drop spaces and case; the others write a space at the start of a word.
        self.words_only = splits["type"] == "Sequence"
        self.space = "" if self.words_only else " "
        characters = byte_characters()
        self.words: dict[str, bytes] = {}
        self.letters = {c: "".join(characters[b] for b in chr(c).encode()) for c in range(256)}

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, word: str, start: str = "") -> bytes:
        ids = self.words.get(start + word)
        if ids is None:
            tokens = self.model.tokenize(start + (word if word.isascii() else word.translate(self.letters)))
            ids = self.words[start + word] = array("I", [t.id for t in tokens]).tobytes()
        return ids

    def __missing__(self, piece: str) -> bytes:
        if plain := PLAIN.fullmatch(piece):
            word, mark, following, last_mark = plain.groups()
            ids = self.word(word.lower()) if self.words_only else self.word(word, SPACE)
            ids += self.word(mark) if mark else b""
            if following:
                ids += self.word(following.lower()) if self.words_only else self.word("", LINE_BREAK) + self.word(following)
                ids += self.word(last_mark) if last_mark else b""
        else:
            ids = self.encode(self.space + piece)
        self[piece] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null."""
        if not text:
            return b""
        if len(self) > MOST_PIECES:
            self.clear()
            self.words.clear()
        if self.words_only:
            return b"".join(map(self.__getitem__, text.split(" ")))
        first, *pieces = LONE_SPACE.split(text) if "  " in text else text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, pieces))


def piece_ids(spec: str) -> PieceIds:
    """The worker's own table for this tokenizer, kept from one task to the next."""
    kept = vars(sys.modules["__main__"]).setdefault("token_ids_by_tokenizer", {})
    return kept.get(spec) or kept.setdefault(spec, PieceIds(spec))
