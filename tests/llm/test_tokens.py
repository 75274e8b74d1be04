"""Token ids, shards, packing and vector search against the tokenizer library and brute force."""

import random
import zlib

import numpy as np
import pytest

from odd_rows import DOCUMENTS, no_documents, odd_documents
from tidelake.llm import id_shards, packing, vector_search
from tidelake.llm.bpe_automaton import Codec, encoded_and_decoded
from tidelake.llm.token_ids import PieceIds, load_tokenizer, read_tokenizer
from tidelake.llm.vector_search import nearest

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def awkward_texts():
    rng = random.Random(5)
    texts = ["a  b", " lead", "x\n y", "don't we'll", "<|endoftext|> a<|endoftext|>b", "Ab.\nCd, ef", "=" * 40, "é́ ß 漢字 😀"]
    return texts + ["".join(rng.choice(" \n\tab.,'s1é<|>$!_-=") for _ in range(50)) for _ in range(800)]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_piecewise_ids_equal_the_tokenizer(name):
    pieces = PieceIds(read_tokenizer(name))
    for text in awkward_texts():
        assert pieces.text(text) == pieces.encode(text), text


def test_automaton_encodes_and_decodes_as_the_tokenizer():
    spec = read_tokenizer(BYTES)
    tokenizer, codec = load_tokenizer(spec), Codec(spec)
    for text in awkward_texts():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids, text
        assert codec.decode(codec.encode(text)) == tokenizer.decode(ids, skip_special_tokens=False)


def test_codec_of_odd_rows(spark):
    got = encoded_and_decoded(odd_documents(spark), read_tokenizer(BYTES)).collect()
    assert len(got) == len(DOCUMENTS) and [r["n_tokens"] for r in got if r["doc_id"] in (2, 3)] == [0, 0]
    assert encoded_and_decoded(no_documents(spark), read_tokenizer(BYTES)).count() == 0


def test_shards_give_every_document_by_key(spark):
    spec = read_tokenizer(BYTES)
    tokenizer = load_tokenizer(spec)
    shards = id_shards.write_shards(odd_documents(spark), "test-shards", spec, end_id=2)
    expected, start = [], 0
    for doc_id, text in sorted(DOCUMENTS, key=lambda r: (r[0] is not None, r[0])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    got = [tuple(r) for r in id_shards.read_documents(shards).orderBy("start").collect()]
    assert got == expected
    found = id_shards.fetch(shards, [1, 3, 4000])
    assert set(found) == {1, 3} and found[3].tolist() == [2]
    assert id_shards.read_documents(id_shards.write_shards(no_documents(spark), "none", spec, 2)).count() == 0


def test_index_is_minimal_and_perfect():
    hashes = [id_shards.key_hash(i * 17, 0) for i in range(3000)]
    _, slots = id_shards.build_index(hashes)
    assert sorted(slots) == list(range(3000))


def test_packing_is_whole_gapless_and_tight(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([100, rng.randint(1, 100), rng.randint(1, 30)])) for i in range(3000)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, length long"), capacity=100).toPandas()
    assert sorted(zip(got.doc_id, got.length)) == rows
    ordered = got.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert got.groupby("sequence_id").length.sum().max() <= 100
    assert got.sequence_id.nunique() <= 1.01 * sum(n for _, n in rows) / 100 + 1


def test_pieces_cover_long_documents(spark):
    pieces = packing.pieces_of(odd_documents(spark), read_tokenizer(WORDS), end_id=1, capacity=512).toPandas()
    assert pieces.length.max() == 512 and len(pieces[pieces.doc_id == 3]) == 1
    assert packing.pack(packing.pieces_of(no_documents(spark), read_tokenizer(WORDS), 1, 512), 512).count() == 0


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 1, (300, 24)).round(1)
    vectors[100:140] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (450, [None] * 24), (500, [float("nan")] * 24)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0", 5)
    ints = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 300, 50):
        scores = ints @ ints[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, r, i, scores[i]) for r, i in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == expected
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true", 5).count() == 0


def test_search_copies_no_vectors_between_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 64)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 32)
    vectors = np.random.default_rng(3).normal(0, 1, (500, 20))
    vectors[10:30] = vectors[5]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(rows.repartition(3), "vec_id % 5 = 0", 4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "BroadcastExchange" not in plan and "CartesianProduct" in plan
    ints = np.floor(256 * vectors).astype(int)
    scores = ints @ ints.T
    np.fill_diagonal(scores, -(1 << 62))
    expected = [(q, r, i, scores[q, i]) for q in range(0, 500, 5)
                for r, i in enumerate(np.lexsort((np.arange(500), -scores[q]))[:4], 1)]
    assert sorted(map(tuple, found.collect())) == expected
