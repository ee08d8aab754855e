"""Operators that judge each text or page by itself.  All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string

import numpy as np
from pyspark.sql import functions as F

from daypanel.llm import language_id, license_scan, secret_scan, toxicity, url_rules
from daypanel.llm.main_text import PageModel, main_text
from daypanel.llm.page_layouts import labelled_pages
from daypanel.llm.tokenizer_quality import quality, repeated_words
from daypanel.llm.url_rules import UrlRule

LONG = "lorem ipsum dolor sit amet " * 20_000


def frame(spark, values, name="text"):
    """Rows with an id, a value, and columns whose names the operators use themselves."""
    rows = [(i, value, "x", "y") for i, value in enumerate(values)]
    return spark.createDataFrame(rows, f"id long, {name} string, found string, score string")


def results(rows, column):
    return [row[0] for row in rows.select(column.alias("r"), "id").orderBy("id").collect()]


def test_main_text_of_unseen_layouts():
    pages = labelled_pages(150, seed=7)
    found = PageModel().fit(labelled_pages(250)).texts([html for html, _ in pages])
    right = sum(text == wanted for text, (_, wanted) in zip(found, pages, strict=True))
    assert right >= 0.85 * len(pages)


def test_main_text_of_odd_pages(spark):
    model = PageModel().fit(labelled_pages(250))
    article = "<article><h1>One &amp;\n two</h1><p>Three <b>four</b>.<p>Fi&shy;ve &lt;6"
    pages = [f"<body><nav><a href=x>Home</a></nav>{article}</article><footer>f</footer>", None, "", article + "</ar"]
    found = results(frame(spark, pages, "html"), main_text(spark, model, F.col("html")))
    text = "One & two\nThree four.\nFi­ve <6"
    assert found == [text, "", "", text]


def test_main_text_keeps_links_and_text_after_stray_quotes():
    model = PageModel().fit(labelled_pages())
    menu = "<nav><ul>" + "<li><a href=/x>Menu entry</a></li>" * 6 + "</ul></nav>"
    prose = "Some words about the matter at hand, and then some more of them. " * 4
    items = [f"Source number {i} of the article" for i in range(8)]
    links = "".join(f'<li><a href="/s?a=1&b=\'{i}\'">{item}</a></li>' for i, item in enumerate(items))
    article = (
        f"""<h1 title="it"s">Heading</h1><p class=it's>{prose}</p><p data-x="a>b" y='"'>See <a href=x>this page</a>.</p>"""
        f"<h2>Sources</h2><ul>{links}</ul><p><a href='/y'>{prose}</a></p>"
    )
    page = f"<body>{menu}<article>{article}</article><footer>Imprint</footer></body>"
    wanted = ["Heading", prose.strip(), "See this page.", "Sources", *items, prose.strip()]
    assert model.texts([page]) == ["\n".join(wanted)]


def test_main_text_marginals_equal_enumeration():
    """Sum-product on a tree is exact: compare with all assignments of a small page."""
    from itertools import product

    from daypanel.llm.main_text import Forest
    from daypanel.llm.page_tree import Tree

    model = PageModel().fit(labelled_pages(60), steps=40)
    forest = Forest([Tree("<div><p>a b</p><ul><li>c</li></ul></div><p>d</p>")])
    own = forest.features @ model.own
    weights, on = 0.0, np.zeros(len(own))
    for states in product((0, 1), repeat=len(own)):
        total = sum(own[i] * s for i, s in enumerate(states))
        for child, parent in enumerate(forest.parents):
            if parent >= 0:
                total += model.pair[forest.groups[child], states[parent], states[child]]
        weights += np.exp(total)
        on += np.exp(total) * np.array(states)
    assert np.allclose(model.marginals(forest)[0], on / weights)


def plain_spans(text):
    """Spans of the three patterns, by Python's own regular expressions."""
    name = "".join
    words = ["password", "passwd", "secret", "token", "api_?key"]
    either = "|".join(name(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in words)
    assign = rf"""({either})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_secret_patterns_equal_plain_search(spark):
    draw = random.Random(3)
    parts = ["token", "SECRET", ": ", "=", '"', "AKIA", "ABCD1234EFGH56", "0123456789abcdef", "é😀", " ", "api_key", "short", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(300)] + [None, "", LONG]
    found = results(frame(spark, texts), secret_scan.find_spans(F.col("text")))
    for text, spans in zip(texts, found, strict=True):
        assert [tuple(s) for s in spans if s["kind"] < 3] == plain_spans(text or "")


def test_random_runs_are_told_from_names_and_redacted(spark):
    keys = [base64.b64encode(hashlib.sha512(bytes([i])).digest()[:45]).decode() for i in range(40)]
    names = ["GetUserAccountSettings2HandlerFactory", "AbstractSingletonProxy3FactoryBeanImplementation"] * 5
    texts = [f"see {word} there" for word in keys + names] + [None]
    rows, spans = frame(spark, texts).withColumn("spans", secret_scan.find_spans(F.col("text"))), F.col("spans")
    found = results(rows, F.exists(spans, lambda s: s["kind"] == 3))
    assert sum(found[:40]) >= 30 and not any(found[40:])
    cut = results(rows, secret_scan.redact(F.col("text"), spans))
    assert cut == ["see [secret] there" if hit else t for hit, t in zip(found, texts, strict=True)]


def test_share_of_random_keys_found(spark):
    """The keys are made up for the test."""
    upper, digits = string.ascii_uppercase, string.digits
    lower = upper.lower()
    least = {
        digits + "ABCDEF": (0.85, 0.95, 0.95),
        upper + "234567": (0.85, 0.9, 0.9),
        lower + "234567": (0.85, 0.9, 0.9),
        lower + digits: (0.85, 0.9, 0.9),
        lower: (0.55, 0.75, 0.8),
        upper + lower + digits + "+/": (0.75, 0.95, 0.95),
    }
    draw = random.Random(4)
    kinds = [(letters, n, share) for letters, shares in least.items() for n, share in zip((20, 32, 40), shares, strict=True)]
    keys = ["".join(draw.choices(letters, k=n)) for letters, n, _ in kinds for _ in range(150)]
    rows, spans = frame(spark, [f"see {key} there" for key in keys]), secret_scan.find_spans(F.col("text"))
    found = results(rows, F.exists(spans, lambda s: s["kind"] == 3))
    for i, (letters, n, share) in enumerate(kinds):
        assert sum(found[150 * i : 150 * (i + 1)]) >= share * 150, (letters, n)


def test_long_words_are_no_secrets(spark):
    words = """counterrevolutionaries internationalization electroencephalographically otorhinolaryngological
        Donaudampfschifffahrtsgesellschaft rechtsschutzversicherungsgesellschaften anticonstitutionnellement
        kraftfahrzeughaftpflichtversicherung electroencefalografista state-of-the-art-solutions
        AbstractSingletonProxyFactoryBean articles/archive/some-topic MAXIMUM_CONNECTION_ATTEMPTS
        INTERNATIONALIZATION backup20240115123000"""
    found = results(frame(spark, words.split()), secret_scan.span_text(secret_scan.find_spans(F.col("text"))))
    assert found == [""] * len(words.split())


RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "example.com", "/en/o"),
]


def test_url_rules(spark):
    urls = {
        "http://WWW.Example.com/en/1?q=/x": ("www.example.com/en/", "allow"),
        "https://a.example.com/en/1": ("example.com/en/", "block"),
        "https://a.example.com/en/old/": ("example.com/en/o", "block"),
        "https://a.example.com/fr/": ("com/", "allow"),
        "https://badexample.org/en/": (None, "allow"),
        "https://example.com": (None, "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    host, path = url_rules.split_url(F.col("url"))
    found = results(frame(spark, urls, "url"), url_rules.judge(spark, RULES, host, path))
    assert [tuple(row) for row in found] == list(urls.values())


def test_licences():
    assert license_scan.licences("A.\nReleased under the MIT License.\nB") == ["MIT"]
    grant, notice = license_scan.SENTENCES["mit-grant"], license_scan.SENTENCES["mit-notice"]
    wrapped = f"Copyright 2020 A\n\n{grant.replace(', ', ',' + chr(10))}\n\n{notice}"
    assert license_scan.licences(wrapped) == ["MIT"]
    clauses = " ".join(license_scan.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    assert license_scan.licences(clauses) == ["BSD-2-Clause"]
    assert license_scan.licences(clauses + " " + license_scan.SENTENCES["bsd-names"]) == ["BSD-3-Clause"]
    assert license_scan.licences(None) == license_scan.licences("no licence here") == []


GNU_NOTICE = """
# This program is free software{0} you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{1} either version {2} of the License, or
# (at your option) any later version.
"""


def test_licence_notices_in_usual_wording():
    notices = {
        GNU_NOTICE.format(";", ";", 2): "GPL-2.0-or-later",
        GNU_NOTICE.format(":", ",", 3): "GPL-3.0-or-later",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
        "// SPDX-License-Identifier: MIT\nint main": "MIT",
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in '
        "compliance with the License.\nYou may obtain a copy of the License at": "Apache-2.0",
    }
    for notice, licence in notices.items():
        assert license_scan.licences(notice) == [licence]
    assert license_scan.licences("SPDX-License-Identifier: Apache-2.0 OR MIT") == ["Apache-2.0", "MIT"]
    for name, sentence in license_scan.SENTENCES.items():
        assert [found for *_, found in license_scan.sentence_ids(f"A. {sentence} B")] == [name]


def test_licences_from_their_own_terms():
    example = f"and a pointer to where the full notice is found.\n\n<the program's name>\n\n{GNU_NOTICE}"
    shared = "in whole or in part; and\n\n b. produce, reproduce, and Share Adapted Material"
    sharing = "if You Share Adapted\nMaterial You produce, the following conditions also apply."
    terms = {
        "The act of\nrunning the Program is not restricted, and the output from the Program\nis covered only if its "
        "contents constitute a work based on the\nProgram." + example.format(";", ";", 2): "GPL-2.0",
        "link or combine any covered work with a work licensed\nunder version 3 of the GNU Affero General Public "
        "License into a single\ncombined work, " + example.format(":", ",", 3): "GPL-3.0",
        "your modified version must prominently offer all users\ninteracting with it remotely through a computer "
        "network. The work will remain governed by version\n3 of the GNU General Public License.": "AGPL-3.0",
        "incorporates\nthe terms and conditions of version 3 of the GNU General Public\nLicense, supplemented by the "
        "additional permissions listed below. This is under the GNU GPL.\n\n  2. Conveying": "LGPL-3.0",
        "each Contributor hereby grants to You a perpetual,\nworldwide, non-exclusive, no-charge, royalty-free, "
        "irrevocable\ncopyright license to reproduce, prepare Derivative Works of,": "Apache-2.0",
        "Each Contributor hereby grants You a world-wide, royalty-free,\nnon-exclusive license:\n\n(a) under": "MPL-2.0",
        f"{shared}.": "CC-BY-4.0",
        f"{shared} for NonCommercial purposes only.{' Other terms.' * 30} {sharing}": "CC-BY-NC-SA-4.0",
    }
    for text, licence in terms.items():
        assert license_scan.licences(text) == [licence]


def test_licences_named_inside_sentences():
    mentions = {
        "The parser is released under the MIT License and needs Python 3": ["MIT"],
        "It is dual-licensed under MIT and Apache 2.0, as you like": ["MIT", "Apache-2.0"],
        "Parts are GPLv3+, others GPLv2": ["GPL-3.0-or-later", "GPL-2.0"],
        "see https://creativecommons.org/licenses/by-sa/4.0/ for terms": ["CC-BY-SA-4.0"],
        "The book was published under MIT Press": [],
    }
    for text, found in mentions.items():
        assert license_scan.licences(text) == found


def test_repeated_words_equal_plain_count():
    draw = random.Random(5)
    for _ in range(200):
        words = [draw.choice([b"a", b"b"]) for _ in range(draw.randint(0, 40))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert repeated_words(words) == len(inside)


def test_quality_of_odd_texts(spark):
    prose = "The harbour lay quiet while the last boats came home, and nobody on the pier spoke of the storm they had met."
    texts = [prose, None, "", "#$% " * 50, "a b c d e f g h " * 9, LONG]
    found = results(frame(spark, texts), quality(F.col("text")))
    assert [row["kept"] for row in found] == [True, False, False, False, False, False]
    assert found[3]["n_symbols"] == 150 and found[1]["n_words"] == 0


def test_language_on_held_out_texts(spark):
    words = {"en": "the of and this with", "de": "der und nicht auch mit", "fr": "le des avec pour une", "es": "el los para con una"}
    draw = random.Random(1)
    text = lambda lang: " ".join(draw.choices(words[lang].split(), k=30))
    rows = spark.createDataFrame([(text(lang), lang) for lang in words for _ in range(40)], "text string, lang string")
    model = language_id.fit(rows.unionByName(spark.createDataFrame([(None, "en"), ("x", None), ("12", "de")], rows.schema)))
    texts = [text(lang) for lang in words for _ in range(5)] + [None, "", "12 %", LONG]
    found = results(frame(spark, texts), language_id.language(spark, model, F.col("text")))
    assert [row["lang_pred"] for row in found[:20]] == [lang for lang in words for _ in range(5)]
    assert [row["lang_pred"] for row in found[20:23]] == ["und"] * 3
    assert all(0 <= row["score"] <= 1 for row in found)


def test_each_pair_of_a_family_has_a_machine():
    places = {"de": -1.0, "nl": 0.0, "en": 1.0}
    languages = list(places) * 20
    model = language_id.LanguageModel(np.array([[places[lang]] for lang in languages], np.float32), languages)
    _, machines = model._within["germanic"]
    assert [names for names, _ in machines] == [["de", "en"], ["de", "nl"], ["en", "nl"]]
    for lang, at in places.items():
        found, score = model.predict(np.array([at], np.float32))
        assert found == lang and 0.5 < score <= 1


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(2)
    common = [f"{a}{b}" for a in ("lor", "mip", "sud", "tam") for b in ("a", "em", "on", "ix", "ul")]

    def text(bad):
        return " ".join(draw.choices(common, k=40) + draw.choices(["scoundrel", "vermin"], k=bad))

    rows = [(text(bad), int(bad > 0)) for bad in [0] * 300 + [2, 4, 8] * 20]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    texts = [text(0) for _ in range(20)] + [text(3) for _ in range(20)] + [None, "", LONG]
    found = results(frame(spark, texts), toxicity.severity(spark, model, F.col("text")))
    assert [row["toxic"] for row in found] == [False] * 20 + [True] * 20 + [False] * 3
    assert model.judge(text(2))[0] < model.judge(text(12))[0]
    empty = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert empty.judge("vermin")[1] is False


def test_licence_tags_and_denials():
    tag = "SPDX-License-Identifier: "
    texts = {
        "EPL-2.0": ["EPL-2.0"], "0BSD": ["0BSD"], "LGPL-2.0-or-later": ["LGPL-2.0-or-later"],
        "(MIT OR BSL-1.0)": ["MIT", "BSL-1.0"], "Zlib-x WITH Some-exception": ["Zlib-x"],
    }
    for text, wanted in texts.items():
        assert license_scan.licences(f"# {tag}{text}\ncode = 1") == wanted, text
    assert license_scan.licences("It is not released under the MIT License.") == []
    assert license_scan.licences("It is released under the MIT License.") == ["MIT"]
    assert license_scan.licences("Fonts: SIL Open Font License. Code: Eclipse Public License 2.0") == ["OFL-1.1", "EPL-2.0"]


def test_languages_without_texts_to_learn_from(spark):
    none = language_id.fit(frame(spark, ["abc", None, "12"]).select("text", F.lit(None).cast("string").alias("lang")))
    no_letters = language_id.fit(frame(spark, ["12", ""]).select("text", F.lit("en").alias("lang")))
    assert none is no_letters is None
    found = results(frame(spark, ["abc", None]), language_id.language(spark, none, F.col("text")))
    assert [tuple(row) for row in found] == [("und", 0.0)] * 2


def test_bands_of_other_scripts(spark):
    """Ordinary sentences pass; rare characters at random don't."""
    draw = random.Random(1)
    good = ["오늘은 날씨가 좋아서 친구와 함께 공원에 산책하러 갔습니다", "आज मौसम बहुत अच्छा है इसलिए हम बाहर घूमने गए और खाना खाया", "היום מזג האוויר נעים מאוד ולכן הלכנו לטייל בפארק"]
    good = [" ".join(draw.sample(text.split() * 3, len(text.split()) * 3)) for text in good]
    bad = [" ".join("".join(chr(draw.randint(low, low + 2000)) for _ in range(6)) for _ in range(40)) for low in (0x13000, 0xE000)]
    assert [row["kept"] for row in results(frame(spark, good + bad), quality(F.col("text")))] == [True] * 3 + [False] * 2


def test_time_of_secrets_grows_with_their_number(spark):
    """Ten times the made-up hashes in a text take about ten times as long to find and mask."""
    import time

    draw = random.Random(4)
    taken = []
    for count in (2_000, 20_000):
        hashes = ["".join(draw.choices("0123456789ABCDEF", k=40)) for _ in range(count)]
        names = [draw.choice(["ä ", "token=", ""]) for _ in hashes]
        text = " ".join(map("".join, zip(names, hashes)))
        rows = frame(spark, [text]).select(secret_scan.find_spans(F.col("text")).alias("spans"), "text").cache()
        start = time.monotonic()
        assert rows.select(F.size("spans")).first()[0] >= 0.9 * count
        masked = rows.select(secret_scan.redact(F.col("text"), F.col("spans"))).first()[0]
        taken.append(time.monotonic() - start)
        assert masked.count("[secret]") >= 0.9 * count
        rows.unpersist()
    assert taken[1] < 25 * taken[0] + 5
