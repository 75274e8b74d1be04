"""Fill-in-the-middle training texts: a document's middle part moves to its end, after a marker.

Cuts are chosen in words or characters, while texts are held as UTF-8. Only characters of several bytes
are recorded, with the bytes that they add; a binary search among them turns an offset in characters
into one in bytes and back, and between them both advance alike. Plain English costs almost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidelake.llm.tables import corpus_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = "<[PSM]>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20


class Offsets:
    """Offsets in a UTF-8 text, by characters and by bytes."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        leads = data[self.bytes]
        self.added = np.concatenate([[0], np.cumsum(1 + (leads >= 0xE0) + (leads >= 0xF0))])
        self.characters = self.bytes - self.added[:-1]
        self.length = len(data) - int(self.added[-1])

    def in_bytes(self, characters):
        return characters + self.added[np.searchsorted(self.characters, characters)]

    def in_characters(self, at):
        return at - self.added[np.searchsorted(self.bytes, at)]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Bytes at which a run of ASCII letters or any other single character begins."""
    letters = (data | 0x20) - np.uint8(97) < 26
    inside = (data & 0xC0) == 0x80
    inside[1:] |= letters[1:] & letters[:-1]
    return np.flatnonzero(~inside)


def cut(text: bytes, draws: tuple[int, int], units: str = "words") -> tuple[int, np.ndarray, np.ndarray]:
    """Number of units, and where prefix and middle end in bytes and in characters."""
    data = np.frombuffer(text, np.uint8)
    offsets = Offsets(data)
    if units == "characters":
        cuts = np.sort(np.array(draws) % (offsets.length + 1))
        return offsets.length, offsets.in_bytes(cuts), cuts
    starts = np.append(word_starts(data), len(data))
    at = starts[np.sort(np.array(draws) % len(starts))]
    return len(starts) - 1, at, offsets.in_characters(at)


def moved(text: bytes, at: np.ndarray, form: str) -> bytes:
    """The text with marked parts: prefix, suffix, middle (psm) or suffix, prefix, middle (spm)."""
    prefix, middle, suffix = PREFIX + text[:at[0]], MIDDLE + text[at[0]:at[1]], SUFFIX + text[at[1]:]
    return suffix + prefix + middle if form == "spm" else prefix + suffix + middle


def draws_of(doc_id: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the document's id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, units: str = "words") -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as a training text, with its middle part moved to the end.

    ``units`` are "words" (runs of ASCII letters, and all other characters one by one) or "characters".
    A tenth of the texts, empty ones and those that already hold a marker stay plain. Of the others, a
    fifth begin with the suffix (spm), the rest with the prefix (psm). A null text counts as empty.
    Returns doc_id, n (units), form, prefix_chars and middle_chars (null if plain) and output.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, form, *draws in zip(*(batch[c].to_pylist() for c in ("text", "form", "first", "second"))):
                n, at, characters = cut(text, draws, units)
                plain = form == "plain"
                rows.append((n, *((None, None) if plain else (characters[0], characters[1] - characters[0])),
                             text if plain else moved(text, at, form)))
            n, prefix, middle, outputs = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), batch["form"], pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(outputs, pa.binary())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    text, draws = F.coalesce("text", F.lit("")), draws_of(F.col("doc_id"), seed)
    form = (F.when((text == "") | text.rlike(MARKERS) | (draws[2] % 100 >= 100 - PLAIN_PERCENT), "plain")
            .when(draws[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    rows = docs.select("doc_id", text.cast("binary").alias("text"), form.alias("form"),
                       draws[0].alias("first"), draws[1].alias("second"))
    moved_texts = rows.mapInArrow(transform, f"""doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long,
                                                 output binary""")
    return moved_texts.withColumn("output", F.col("output").cast("string"))


def original(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output of."""
    parts = F.split(output, MARKERS)
    return (F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.concat(parts[1], parts[3], parts[2])))


def document_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document as a training text, and of the text restored from it."""
    output = F.col("output")
    return fill_in_middle(corpus_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(output.cast("binary"), 256).alias("output_sha256"),
        F.sha2(original(output, F.col("form")).cast("binary"), 256).alias("restored_sha256"))
