"""Near-duplicates and repeated passages against brute force on made-up texts."""

import random
from collections import Counter

from odd_rows import DOCUMENTS, no_documents, odd_documents
from tidelake.llm.components import components
from tidelake.llm.near_duplicates import keep_one_of_each, near_duplicates
from tidelake.llm.repeated_passages import remove_repeats, without_repeats
from tidelake.llm.shingles import shingle_hashes


def copies_with_edits():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(20, 120))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_classes_and_links_equal_brute_force(spark):
    rows = copies_with_edits()
    sets = {i: set(shingle_hashes(t).tolist()) for i, t in rows}
    links, group = Counter(), {i: i for i in sets}
    for a in sets:
        for b in range(a + 1, len(rows)):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in
           near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert links and got == {i: (group[i], links[i]) for i in sets}


def test_odd_rows_have_classes_of_their_own(spark):
    got = near_duplicates(odd_documents(spark)).collect()
    assert len(got) == len(DOCUMENTS) and all(r["class_id"] == r["doc_id"] for r in got)
    assert near_duplicates(no_documents(spark)).count() == 0
    kept = keep_one_of_each(odd_documents(spark))
    assert kept.columns == odd_documents(spark).columns and kept.count() == len(DOCUMENTS)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (200, 200)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 200: 200}


def kept_by_brute_force(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        out[i] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(4)
    passages = ["".join(rng.choice("abcdé ") for _ in range(400)) for _ in range(4)]
    rows = []
    for i in range(120):
        text = "".join(rng.choice("abcd ") for _ in range(rng.randint(0, 150)))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, 350)
            text += rng.choice(passages)[at:at + rng.randint(50, 250)] + rng.choice(["", "x", "a" * 300, "ab" * 120])
        rows.append((i, text))
    for i in range(200, 290):  # lines that repeat at about the number of grams in a window
        line = "".join(rng.choice("abcdefgh ") for _ in range(60 + i % 3))
        around = "".join(rng.choice("abcd ") for _ in range(i % 2 * 90))
        rows.append((i, around + line * 3 + around[::-1]))
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: bytes(r["data"]) for r in remove_repeats(docs).select("row.doc_id", "data").collect()}
    assert got == kept_by_brute_force([*rows, (500, None), (501, "")])


def test_removal_keeps_rows_columns_and_whole_characters(spark):
    passage = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(80))
    docs = spark.createDataFrame([(1, passage), (2, "é" + passage + "ü")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in without_repeats(docs).collect()} == {1: passage, 2: "éü"}
    odd = without_repeats(odd_documents(spark))
    assert odd.columns == odd_documents(spark).columns and odd.count() == len(DOCUMENTS)
    assert without_repeats(no_documents(spark)).count() == 0
