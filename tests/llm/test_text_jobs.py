"""Shards, page texts, licences and reply order on small rows made up for the tests."""

from __future__ import annotations

import random
import textwrap
import time
from itertools import combinations_with_replacement, pairwise
from pathlib import Path

import numpy as np

from basketlens.llm import licence_rules, quotations, sharding
from basketlens.llm.licences import RULES, find_licences
from basketlens.llm.quotations import reply_order
from basketlens.llm.sharding import Groups, cuts, shard_evenly
from basketlens.llm.web_text import main_text


def test_shards_are_even_and_keep_groups(spark):
    texts = [f"{'x' * (i * 37 % 400)}{i}" for i in range(600)] + ["same"] * 200 + [None, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = shard_evenly(docs, 7).collect()
    assert sorted(row.row.doc_id for row in found) == list(range(len(texts)))
    sizes, shards, slots = [0] * 7, {}, {}
    for row in found:
        sizes[row.shard] += row.size
        shards.setdefault(row.row.text or "", set()).add(row.shard)
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(len(own) == 1 for own in shards.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(sizes) - min(sizes) <= 2 * 404
    assert shard_evenly(docs.limit(0), 7).count() == 0


def test_capacity_is_the_smallest_feasible():
    """Made-up group sizes against all ways to cut them into consecutive shards."""
    random.seed(2)
    for _ in range(300):
        sizes = sorted(random.choices(range(1, random.choice([3, 40])), k=random.randint(1, 9)), reverse=True)
        shards = random.randint(1, 4)
        feasible = [
            max(sum(sizes[a:b]) for a, b in pairwise([0, *inner, len(sizes)]))
            for inner in combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        ]
        distinct = sorted(set(sizes), reverse=True)
        capacity, places = cuts(Groups(np.array(distinct), np.array([sizes.count(size) for size in distinct])), shards)
        assert capacity == min(feasible)
        assert max(sum(sizes[a:b]) for a, b in pairwise([0, *places, len(sizes)])) == capacity


def test_texts_of_one_length(spark, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED_ROWS", 20)
    texts = [f"{i:06}" for i in range(700)] * 2
    docs = spark.createDataFrame([(i % 900, text, "a", 1) for i, text in enumerate(texts)], "doc_id long, text string, bytes string, shard int")
    found = shard_evenly(docs, 5).collect()
    shards, slots = {}, {}
    for row in found:
        shards.setdefault(row.row.text, set()).add(row.shard)
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(len(own) == 1 for own in shards.values())
    assert sorted(slots) == list(range(5)) and all(sorted(own) == list(range(280)) for own in slots.values())


def test_page_text_leaves_the_frame_out():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="page"><header><p>Site name and motto</p></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this site, as all do.</div>
    <article><h1>Head &amp; tail</h1><p>First  part of <b>the</b> text,<br>long enough to read.<p>Short.
    <ul><li>One<li>Two</ul><form><input><p>Your mail</p></form><script>var x = "<p>no</p>";</script></article>
    <aside>More of the same elsewhere</aside><section id="comments"><p>I liked this very much, thank you all.</p></section>
    <footer>All rights</footer></body></html>"""
    assert main_text(page) == "Head & tail First part of the text, long enough to read. Short. One Two"
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == ""
    assert main_text("<p>plain &lt;text&gt;") == "plain <text>"


def test_page_text_without_article_keeps_short_paragraphs():
    texts = ["long " * 1000, *(f"{i} " + "short " * 13 for i in range(5))]
    parts = "".join(f"<div><p>{text}</p></div>" for text in texts)
    page = f"<body><div class='menu'><p>Home</p></div><div>{parts}</div><div id='footer'><p>Imprint</p></div></body>"
    assert main_text(page) == " ".join(" ".join(texts).split())
    assert main_text(f"<body><div><p>{texts[0]}</p></div><div><p>End</p></div></body>").endswith("long End")


LONG = "Some words that tell a story of length, as an article has them. " * 20


def test_names_do_not_delete_article_text():
    text = " ".join(LONG.split())
    assert main_text(f"<article class='post share-enabled'><p>{LONG}</p></article>") == text
    for name in ("related-work", "search", "share"):
        assert main_text(f"<main><p>{LONG}</p><section id='{name}'><p>{LONG}</p></section></main>") == f"{text} {text}"
    assert main_text(f"<article><p>A short one, yet an article.</p></article><article><p>{LONG * 9}</p></article>").startswith("A short one")
    for name in ("comments", "comment-list", "ad", "ad-box", "cookie-notice"):
        assert main_text(f"<article><p>{LONG}</p><div class='{name}'><p>{LONG}</p></div></article>") == text


def test_thin_sections_of_an_article_go():
    """Only their density tells these sections from text."""
    links = "".join(f"<li><a href='/{i}'>Another page of the site, number {i}</a></li>" for i in range(9))
    page = f"<main><ul>{links}</ul><div><p>{LONG}</p><p>End.</p></div><div class='share'><p>Pass it on</p></div></main>"
    assert main_text(page) == " ".join(f"{LONG} End.".split())


def test_deep_nesting_takes_linear_time():
    begin = time.monotonic()
    assert main_text("<div>" * 100_000 + "text" + "</p></b></div>" * 100_000) == "text"
    assert time.monotonic() - begin < 20


def test_licences(spark):
    whole = " ".join(RULES["MIT-text"])
    rows = [(1, None), (2, ""), (3, f"Intro.\n{whole.upper()}\nEnd."), (4, "released under the  MIT license.\nAll rights reserved."), (5, "A license.")]
    rows.append((6, RULES["MIT-text"][0] + "\nSomething else.\n" + RULES["MIT-text"][1]))
    found = {row.row.doc_id: row.licences for row in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [], 2: [], 3: ["MIT-text"], 4: ["MIT-notice", "All-rights-reserved"], 5: [], 6: []}


def test_licences_over_several_lines(spark):
    mit = textwrap.fill(" ".join(RULES["MIT-text"]), 75)
    header = textwrap.indent(textwrap.fill(" ".join(RULES["GPL-3.0-header"]), 60), " * ")
    texts = {
        f"Copyright (c) 2020 A. Person\n{mit}": ["MIT-text"],
        f"/*\n * Copyright 2020 A. Person\n{header}\n */\nint x;": ["GPL-3.0-header"],
        "A title\nReleased under the MIT License\nand more words": ["MIT-notice"],
        "We said that it is not released under the MIT License": [],
        "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0-notice"],
        "# SPDX-License-Identifier: MPL-2.0\nimport os": ["MPL-2.0-notice"],
    }
    for name in ("Apache-2.0", "GPL-2.0", "MPL-2.0"):
        whole = (Path(licence_rules.__file__).parent / "licence_texts" / f"{name}.txt").read_text()
        texts[whole] = [f"{name}-text"]
    found = {row.row.text: row.licences for row in find_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    for text, names in texts.items():
        assert found[text][: len(names) or None] == names
    own = find_licences(spark.createDataFrame([("Free for\nall. Released under the MIT License.",)], "text string"), rules=[("Own", ["Free for all."])])
    assert own.first().licences == ["Own"]


def test_licence_notices(spark):
    notices = {
        "This project is licensed under the terms of the MIT license.": ["MIT"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;": ["MIT", "Apache-2.0"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["MIT", "Apache-2.0"],
        "License: MIT": ["MIT"],
        "Words.\n\n## License\n\nMIT\n\nMore words": ["MIT"],
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": ["BSD"],
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": ["CC-BY-SA-4.0"],
        "All content is licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "This article is distributed under the terms of the Creative Commons Attribution 4.0 International License, which permits unrestricted use.": ["CC-BY-4.0"],
        "Licensed under the EPL 2.0.": ["EPL-2.0"],
        "You can use it under GPLv3 or later.": ["GPL-3.0"],
        "It was not released under the MIT License.": [],
        "This was published under MIT supervision. The licence is old.": [],
        "." * 1_000_000 + "x": [],
        "\n" * 300_000 + "x" + " \n" * 100_000 + "y": [],
    }
    rows = [(text, "a") for text in [*notices, "License: MIT"]]
    begin = time.monotonic()
    docs = spark.createDataFrame(rows, "text string, numbers string")
    found = find_licences(docs).collect()
    assert time.monotonic() - begin < 30
    assert [row.licences for row in found] == [[f"{name}-notice" for name in notices[row.row.text]] for row in found]
    assert len(found) == len(rows) and find_licences(docs.limit(0)).count() == 0


def test_replies_follow_what_they_quote(spark):
    rows = [
        (1, 0, "user", "Where is it?\nI looked."),
        (1, 1, "assistant", "> Where is it?\nIn the hall."),
        (1, 2, "user", "> Where is it?\n> I looked.\nNobody knows."),
        (1, 3, None, ">> where is  it?\n> In the hall.\nThanks!"),
        (2, 0, "user", "> Unknown words\nHello"),
        (None, 5, "user", None),
    ]
    found = reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.thread, r.number, r.reply_to, r.own_text) for r in found] == [
        (None, 5, None, ""),
        (1, 0, None, "Where is it?\nI looked."),
        (1, 1, 0, "In the hall."),
        (1, 3, 1, "Thanks!"),
        (1, 2, 0, "Nobody knows."),
        (2, 0, None, "Hello"),
    ]


def test_quotes_with_a_changed_first_line(spark):
    rows = [
        (1, 0, "user", "Good morning all.\nThe key is lost.\nWho has it?"),
        (1, 1, "user", "Hello."),
        (1, 2, "user", "> [...]\n> The key is lost.\n> Who has it?\nI do."),
        (1, 3, "user", "> Anna wrote:\n> Hello.\n> The key is lost.\n> Who has it?\nSo do I."),
    ]
    found = reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {row.number: row.reply_to for row in found} == {0: None, 1: None, 2: 0, 3: 0}


MESSAGES = "conv_id long, turn long, role string, text string, thread string, depth int"


def _reply_to_and_place(spark, rows: list[tuple]) -> dict:
    found = reply_order(spark.createDataFrame([(*row, "x", 1) for row in rows], MESSAGES)).collect()
    assert all(row.row.thread == "x" for row in found)
    return {(row.thread, row.number): (row.reply_to, row.depth, row.position) for row in found}


def test_branches_with_trimmed_quotes(spark):
    rows = [
        (1, 0, "user", "Who comes?"),
        (1, 1, "user", "> Who comes?\nI do."),
        (1, 2, "user", "> Who comes?\nThanks!"),
        (1, 3, "user", "> I do.\nThanks!"),
        (1, 4, "user", "> Thanks!\nFor what?"),
    ]
    assert _reply_to_and_place(spark, rows) == {
        (1, 0): (None, 0, 0),
        (1, 1): (0, 1, 1),
        (1, 3): (1, 2, 2),
        (1, 4): (3, 3, 3),
        (1, 2): (0, 1, 4),
    }
    assert reply_order(spark.createDataFrame([], MESSAGES)).count() == 0


def test_reply_order_of_random_threads(spark, monkeypatch):
    """Made-up threads against a plain walk over each tree, with threads dealt out in small parts."""
    monkeypatch.setattr(quotations, "PART", 7)
    random.seed(5)
    parents, rows = {}, []
    for thread in range(3):
        for number in range(60):
            parent = random.choice([None, number - 1, random.randrange(number)]) if number else None
            parents[thread, number] = parent
            quote = "" if parent is None else f"> Message {parent} of {thread}\n"
            rows.append((thread, number, None, f"{quote}Message {number} of {thread}\nok"))
    expected = {}

    def walk(thread: int, parent: int | None, depth: int, place: int) -> int:
        for number in range(60):
            if parents[thread, number] == parent:
                expected[thread, number] = (parent, depth, place)
                place = walk(thread, number, depth + 1, place + 1)
        return place

    for thread in range(3):
        walk(thread, None, 0, 0)
    assert _reply_to_and_place(spark, rows + rows[:5]) == expected
