"""Fill-in-the-middle texts against Python's own strings, and their exact round trip."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from odd_rows import DOCUMENTS, no_documents, odd_documents
from tidelake.llm.fill_in_middle import cut, fill_in_middle, original

WORD = re.compile("[A-Za-z]+|[^A-Za-z]")


def units_of(text, units):
    return WORD.findall(text) if units == "words" else list(text)


@pytest.mark.parametrize("units", ["words", "characters"])
def test_cuts_equal_those_of_strings(units):
    rng = random.Random(3)
    texts = ["", "a", "é", "😀", "no marks", "漢字"] + ["".join(rng.choice("abZ é漢😀\n\r'") for _ in range(40)) for _ in range(500)]
    for text in texts:
        parts = units_of(text, units)
        draws = rng.randrange(2 ** 32), rng.randrange(2 ** 32)
        first, last = sorted(d % (len(parts) + 1) for d in draws)
        n, at, characters = cut(text.encode(), draws, units)
        ends = ["".join(parts[:first]), "".join(parts[:last])]
        assert n == len(parts)
        assert list(at) == [len(e.encode()) for e in ends] and list(characters) == [len(e) for e in ends]


def expected(doc_id, text, units):
    """Form and output of a document by slices of its list of units."""
    draws = [int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    parts = units_of(text, units)
    first, last = sorted(d % (len(parts) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(p) for p in (parts[:first], parts[first:last], parts[last:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return "plain", text
    if draws[3] % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("units", ["words", "characters"])
def test_documents_are_moved_and_restored(spark, units):
    texts = [(i, f"<P{'é' * (i % 5)}<S text no. {i} >M><") for i in range(100, 300)] + [(300, "has <M> inside")]
    docs = odd_documents(spark).select("doc_id", "text", "n_words").union(spark.createDataFrame(
        [(i, t, "x") for i, t in texts], "doc_id long, text string, n_words string"))
    rows = fill_in_middle(docs, seed=7, units=units).withColumn("text", original(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) + len(DOCUMENTS)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r["form"], r["output"]) == expected(r["doc_id"], r["text"], units)
    assert sorted(r["text"] for r in rows) == sorted(t or "" for _, t in [*texts, *DOCUMENTS])
    assert fill_in_middle(no_documents(spark)).isEmpty()
