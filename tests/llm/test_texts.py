"""Main text, quality, language and license operators on small made-up texts."""

import random
import time

import numpy as np
import pytest

from odd_rows import DOCUMENTS, no_documents, odd_documents
from tidelake.llm import language, licenses, quality_forest
from tidelake.llm.main_text import extract_text, main_text

PAGE = """<html><head><title>t</title><script>var a = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
<article><h1>A &amp; B</h1><p>First   part<br>goes on.<p>Second <b>part</b>.<div class="comments"><p>Nice!</p></div></article>
<footer>(c) site</footer></body></html>"""


def test_main_text_keeps_the_article_only():
    assert main_text(PAGE) == "A & B\n\nFirst part goes on.\n\nSecond part."
    assert main_text(None) == main_text("") == main_text("<!-- only -->") == ""
    assert main_text("plain &lt;text&gt") == "plain <text>"


@pytest.mark.parametrize("around, article", [
    ('<div class="content has-sidebar">', '<article>'), ('<div class="sidebar">', '<article>'),
    ('<div id="social">', '<main class="notice">'), ('<div>', '<article class="post category-cookies">'),
    ('<div>', '<article class="post"><div class="no-comments">'),
])
def test_names_around_an_article_do_not_remove_it(around, article):
    page = f'<body><p>Outside</p>{around}{article}<p>Story</p><div class="share_buttons">Share</div></div></body>'
    assert main_text(page) == "Story"


COMMENT = '<ol class="comment-list"><li><article class="comment-body"><p>Nice!</p></article></li></ol>'


@pytest.mark.parametrize("page, text", [
    ("<article><p>Part 1</p></article><div><article><p>The second part</p></article></div>", "Part 1\n\nThe second part"),
    ("<main><h1>Live</h1><article>10:00 Start</article><p>Between</p><article>11:00 End</article></main>",
     "Live\n\n10:00 Start\n\nBetween\n\n11:00 End"),
    (f'<article><p>Story</p>{COMMENT}</article><article class="teaser">Read on</article>', "Story"),
    (f"<main><p>Story</p>{COMMENT}</main>", "Story"),
    (f"<div><p>Story</p></div>{COMMENT}", "Story\n\nNice!"),
    ('<article class="teaser">One</article><article class="teaser">Two</article>', "One\n\nTwo"),
])
def test_all_articles_of_a_page_are_kept(page, text):
    assert main_text(page) == text


def test_subtrees_on_many_pages_of_a_host_are_templates(spark):
    box = "<div><p>Read our other stories</p></div>"
    rows = [(i, "http://one.example/a", f"<body>{box}<p>Story {i}</p></body>") for i in range(12)]
    rows += [(12, "http://two.example/a", f"<body>{box}<p>Alone</p></body>"), (13, None, None), (13, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "2 AS subtree")
    got = extract_text(pages, min_pages=10).collect()
    texts = {r["page_id"]: r["text"] for r in got}
    assert len(got) == 15 and texts[3] == "Story 3" and texts[13] == ""
    assert texts[12] == "Read our other stories\n\nAlone"
    assert extract_text(pages.limit(0)).count() == 0


def test_copied_stories_are_no_templates(spark):
    menu = "<div>All topics</div>"
    copied = [f"{menu}<article><div>Copied story</div></article>"] * 12 + [f"{menu}<p>Copied page</p>"] * 12
    quoting = [f"{menu}<p>Report {i}</p><p>Shared statement</p>" for i in range(12)]
    others = [f"{menu}<p>Story {i}</p>" for i in range(130)]
    rows = [(i, f"http://one.example/{i}", page) for i, page in enumerate(copied + quoting + others)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in (0, 12, 24, 36)] == ["Copied story", "Copied page", "Report 0\n\nShared statement", "Story 0"]


@pytest.mark.parametrize("text, expected", [
    (None, (0, 0, 0, 0, 0)), ("a b\x0bc", (3, 3, 0, 0, 0)), ("é$ x\né$ x\n\n", (4, 6, 2, 1, 0)),
    ("a b c d e f a b c d e", (11, 11, 0, 0, 10)), ("a a a a a a", (6, 6, 0, 0, 6)),
])
def test_rule_statistics(text, expected):
    assert quality_forest.text_statistics(text) == expected


def made_up_texts(n):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    return [" ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(n)]


def test_forest_rejects_what_labels_call_bad_and_keeps_the_rest(spark):
    texts = made_up_texts(400)
    rows = [(i, t.replace(" ", "### ") if i % 8 == 0 else t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 > 0)) for i in range(0, 200)], "doc_id long, quality int")
    got = {r["doc_id"]: r["kept"] for r in quality_forest.judge_quality(docs, labels).collect()}
    assert all(got[i] == (i % 8 > 0) for i in range(200, 400))
    assert quality_forest.keep_good(odd_documents(spark), labels.limit(0)).columns == odd_documents(spark).columns
    assert quality_forest.judge_quality(no_documents(spark), labels).count() == 0


def test_language_of_held_out_documents(spark):
    endings = {"aa": "tion ing the and", "bb": "heit ung der und", "cc": "eaux ment les une"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice("mnprst") + rng.choice(endings[lang].split()) for _ in range(40)), lang)
            for i, lang in enumerate(rng.choices(list(endings), k=400))]
    rows += [(1000, None, "aa"), (1001, "123 !", "bb"), (1002, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify_languages(docs).collect()
    truth = {r[0]: r[2] for r in rows}
    held = [r for r in got if r["held_out"] and r["doc_id"] < 1000]
    assert held and sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.98 * len(held)
    assert {r["lang_pred"] for r in got if r["doc_id"] >= 1000} == {"und"}
    assert language.identify_languages(docs.limit(0)).count() == 0


def test_languages_without_labels_are_rejected(spark):
    endings = {"aa": "tion ing the and", "bb": "heit ung der und", "cc": "eaux ment les une", "dd": "zione ato gli ed", None: "ksi ssa yö ovat"}
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice("mnprst") + rng.choice(endings[lang].split()) for _ in range(40)), lang)
            for i, lang in enumerate(rng.choices(list(endings), k=600))]
    rows += [(i, " ".join("".join(rng.choices("qxzwkvj", k=6)) for _ in range(40)), None) for i in range(600, 700)]
    got = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    known = [r["accepted"] for r in got if r["held_out"] and rows[r["doc_id"]][2]]
    unknown = [r["accepted"] for r in got if not rows[r["doc_id"]][2]]
    assert sum(known) >= 0.95 * len(known) and sum(unknown) <= 0.05 * len(unknown)


def test_notices_are_found_wherever_they_stand(spark):
    notices = [(name, notice) for name, wordings in licenses.NOTICES.items() for notice in wordings]
    texts = made_up_texts(len(notices) + 1)
    rows = [(i, f"{texts[i]} {notice} {texts[i]}") for i, (_, notice) in enumerate(notices)]
    docs = spark.createDataFrame([*rows, (9999, texts[-1])], "doc_id long, text string")
    got = sorted((r["doc_id"], r["license"], r["first_word"]) for r in licenses.find_notices(docs).collect())
    assert got == [(i, name, len(texts[i].split())) for i, (name, _) in enumerate(notices)]
    assert licenses.find_notices(odd_documents(spark)).count() == 0
    assert len(DOCUMENTS) == odd_documents(spark).count()


@pytest.mark.parametrize("text, names", [
    ("Frob is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License\n"
     "# as published by the Free Software Foundation; either version 3 of the License, or\n# (at your option) any later version.",
     ["GPL-3.0"]),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
     " License as published by the Free Software Foundation; either version 2.1 of the License, or any later version.", ["LGPL-2.1"]),
    ("it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3"
     " of the License, or (at your option) any later version.", ["AGPL-3.0"]),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted,"
     " provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("This is free and unencumbered software released into the public domain. Anyone is free to copy it.", ["Unlicense"]),
    ("Our photos are shared under CC BY 4.0, unless noted.", ["CC-BY-4.0"]),
    ("The code of this project is licensed under the MIT license, see there.", ["MIT"]),
    ("All of it is licensed under the GNU General Public License, version 2, and no other.", ["GPL-2.0"]),
    ("You may use it under the terms of the Apache License 2.0 or, if you like, it is available under the MIT License.",
     ["Apache-2.0", "MIT"]),
    ("The license of the harbour was granted under the terms of the old contract.", []),
])
def test_notices_in_other_words(text, names):
    known = licenses.prepared(licenses.NOTICES)
    for around in ("", " ".join(made_up_texts(9))):
        assert [name for name, _, _ in licenses.notices_in([f"{around} {text} {around}"], known)[0]] == names


def test_bands_find_what_brute_force_finds():
    """Notices with words changed, at any place of a long text, against the share held by every window."""
    known = licenses.prepared(licenses.PASSAGES)
    rng = random.Random(8)
    filler = made_up_texts(2)[1].split() * 40
    for name, passages in licenses.PASSAGES.items():
        words = max(passages, key=len).split()
        for _ in range(8):
            changed = list(words)
            for _ in range(rng.randint(0, 2 + len(words) // 30)):
                changed[rng.randrange(len(words))] = "harbour"
            at = rng.randrange(len(filler))
            text = " ".join(filler[:at] + changed + filler[at:])
            hashes = licenses.shingle_hashes(text)
            held = {n.name for n in known.notices if np.isin(n.shingles, hashes).mean() >= licenses.CONTAINED}
            got = {n for n, _, _ in licenses.notices_in([None, "few words", text, ""], known)[2]}
            assert bool(got) == bool(held) and got <= held, (name, changed)


def test_license_tags():
    text = "# SPDX-License-Identifier: MIT\nTwo words\n// SPDX-License-Identifier:Apache-2.0, see there"
    assert licenses.tags_in(text) == [("MIT", 0, 1.0), ("Apache-2.0", 6, 1.0)]
    assert licenses.tags_in(None) == licenses.tags_in("SPDX-License-Identifier:\nMIT") == []


def test_malformed_pages_take_no_longer_than_others():
    for unclosed in ("<a x", '<a x="', "<p '", '<a x=">', "<!--", "<script>"):
        start = time.perf_counter()
        assert main_text("<p>Hello there.</p>" + unclosed * (1_000_000 // len(unclosed))).startswith("Hello there.")
        assert time.perf_counter() - start < 5, unclosed


def test_numbers_and_signs_have_no_language(spark):
    rows = [(i, t, "en") for i, t in enumerate(["the house by the river is old"] * 40)] + [(100, "12 ½ ² Ⅷ", None)]
    got = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert got.where("doc_id = 100").first()["lang_pred"] == "und" and got.where("doc_id = 1").first()["lang_pred"] == "en"


def test_every_text_faces_a_limit(spark):
    """All labelled texts are good and fire no rule, so other texts are judged by their limit too."""
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(30, 300))) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (999, "few words")], "doc_id long, text string")
    labels = spark.range(200).selectExpr("id AS doc_id", "1 AS quality")
    assert np.isfinite(quality_forest.fit_quality(docs, labels).limits).all()
    kept = {r["doc_id"]: r["kept"] for r in quality_forest.judge_quality(docs, labels).collect()}
    assert not kept.pop(999) and sum(kept.values()) >= 199
