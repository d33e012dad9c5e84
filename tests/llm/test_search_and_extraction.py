"""Neighbours against brute force, page texts against written ones, and license notices."""

import time

import numpy as np
import pytest

from peerlens.llm import licenses, neighbours, pages


def test_recall_against_brute_force(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in neighbours.embedding_neighbours(spark, folder).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for query in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[query]
        got = sorted(found[ids[query]])
        assert [rank for rank, _, _ in got] == list(range(1, 21))
        assert [score for _, _, score in got] == pytest.approx([scores[ids == vec_id][0] for _, vec_id, _ in got])
        best = [i for i in np.argsort(-scores) if i != query][:20]
        hits += len({vec_id for _, vec_id, _ in got} & set(ids[best]))
    assert hits / (20 * len(found)) >= 0.9


def test_odd_vectors_ties_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 4)
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (5, [2.0, 0.0]), (4, [2.0, 0.0]), (1, [9.0, 1.0]), (2, None), (3, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [None, 1.0]), (8, [inf, 1.0]), (9, []), (10, [-1.0, 0.0]), (11, [7.0, 7.0, 7.0])]
    rows += [(0, [1.0, 0.0]), (4, [2.0, 0.0]), (4, [3.0, 0.0])]  # repeated ids
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, score int")
    got = [tuple(r) for r in neighbours.nearest(df, df.where("vec_id in (0, 2)"), 3).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 9.0), (0, 2, 4, 2.0), (0, 3, 5, 2.0)]
    assert neighbours.nearest(df.limit(0), df).count() == 0


#: Made-up pages and the text a reader would keep.
PAGES = [
    ("<html><body><nav><a href=/>Home</a></nav><article><h1>A  title</h1><p>First &amp; <b>best</b>er<br>line.<p>Second.</article>"
     "<footer>&copy; us</footer>", "A title\n\nFirst & bester line.\n\nSecond."),
    ("<div id='cookie-notice'>We use cookies, many of them, on every page</div><div class=content><h2>News</h2><p>One two three four.</p>"
     "<p>Five <a href=x>six</a>.</p></div><div class='right sidebar'><p>Many more words in the sidebar than in the text itself</p></div>"
     "<section id=comments><p>Great post, thank you so very much indeed</p></section>", "News\n\nOne two three four.\n\nFive six."),
    ("<main><header><h1>Head</h1></header><script>var a='</p><p>no'</script><style>p{}</style><!-- <p>no</p> --><p>Yes&#33;</p>"
     "<form><p>Sign up</p></form></main>", "Head\n\nYes!"),
    ("just text", "just text"), ("", ""), (None, ""), ("<nav>menu</nav>", ""), ("<p>cut < off <b", "cut < off <b"), ("</p></div><p>stray</p>", "stray"),
]


def test_page_texts(spark):
    df = spark.createDataFrame([(i, None, html, "x") for i, (html, _) in enumerate(PAGES)], "page_id bigint, url string, html string, text string")
    assert {r.page_id: r.text for r in pages.extract_text(df).collect()} == {i: text for i, (_, text) in enumerate(PAGES)}
    assert pages.extract_text(df.limit(0)).count() == 0


LONG = [f"Paragraph {i} has a good number of words, as the paragraphs of an article do." for i in range(10)]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in LONG)


def test_names_do_not_drop_the_article():
    inner = f"<h2 id='search-algorithms'>Search</h2>{PARAGRAPHS}<pre>x = 1 <span class='hljs-comment'># one</span></pre><div class='share'><a href=x>Share</a></div>"
    text = "\n\n".join(["Search", *LONG, "x = 1 # one"])
    for tag in ("article", "div"):
        for around in ("<div class='layout has-sidebar'>", "<div class='widget'>", "<form id=page>"):
            page = f"<body>{around}<{tag}>{inner}</{tag}><div class=sidebar><p>Other things to read</p></div></{around[1:5].strip()}><p><a href=y>Top</a></p>"
            assert pages.main_text(page) == text, (tag, around)


def test_unlinked_text_around_the_article_goes():
    page = (f"<body><div>Welcome to our site</div><div><h1>Title</h1><div>{PARAGRAPHS}</div><p>The end.</p></div>"
            "<div class=feedback><p>Great post, thanks!</p></div><div>Copyright 2024 Example Company</div></body>")
    assert pages.main_text(page) == "\n\n".join(["Title", *LONG, "The end."])
    assert pages.main_text(page.replace("<div><h1>", "<main><h1>").replace("end.</p></div>", "end.</p></main>")) == "\n\n".join(["Title", *LONG, "The end."])


def test_quotes_and_unclosed_tags():
    assert pages.main_text("""<p>One <a href="x"">two</a> three</p><p title=it's>Four</p><p title = "a > b">Five</p><p title='>'>Six</p>""") == "One two three\n\nFour\n\nFive\n\nSix"
    begun = time.process_time()
    assert pages.main_text("<b " * 33_000).startswith("<b <b") and pages.main_text("<p>a</p>" + "<b " * 33_000 + "<!-- cut").endswith("<b")
    assert len(pages.main_text('<a href="' * 11_000)) > 0 and pages.main_text("<p>a</p><i =" + '="' * 50_000)
    assert time.process_time() - begun < 1


def test_density_sums_equal_a_recursive_sum():
    blocks = pages.parse(f"<body><div><h1>T</h1>own text<div>{PARAGRAPHS}</div></div><ul><li><a href=x>a link</a></ul></body>")
    pages._measure(blocks)
    counts = lambda block: (sum(len("".join(part.split(" "))) for part in block.content if isinstance(part, str))
                            + sum(counts(part) for part in block.content if isinstance(part, pages.Block)))
    for block in blocks:
        assert block.chars == counts(block)
        inner = [part for part in block.content if isinstance(part, pages.Block)]
        assert not inner or block.total >= sum(part.density for part in inner) > 0


def test_titles_and_short_sections_beside_the_densest_block():
    page = f"<body><nav>Menu</nav><div><h1>Title</h1>Loose words.<div>{PARAGRAPHS}</div><section><p>Short end.</p></section><ul><li><a href=x>Next page</a></ul></div>"
    assert pages.main_text(page) == "\n\n".join(["Title", "Loose words.", *LONG, "Short end."])


def test_sample_pages_without_article_tags(data_root):
    import pyarrow.parquet as pq

    for page in pq.read_table(data_root / "sf0.01" / "pages.parquet")["html"].to_pylist():
        article = page[page.index("<article>"):page.index("</article>") + 10]
        renamed = page.replace("<article>", "<div>").replace("</article>", "</div>")
        assert pages.main_text(renamed) == pages.main_text(page) == pages.main_text(article)


def test_long_and_deep_pages():
    paragraphs = [f"paragraph {i} with some words" for i in range(20_000)]
    assert pages.main_text("<article>" + "".join(f"<p>{text}</p>" for text in paragraphs) + "</article>") == "\n\n".join(paragraphs)
    assert pages.main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def test_license_notices(spark):
    texts = [
        "Some words. Released under the MIT License. More words.", "licensed under the Apache license, version NEW 2.0",  # four words in a row are enough to find it
        "x\nLicensed under CC BY-NC 4.0.\ny\nLicensed under CC BY-NC 4.0.", "Released under water, the license of fish", None, "", "the " * 50_000 + licenses.NOTICES["GPL-3.0 header"],
    ]
    df = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id bigint, text string, license string")
    got = sorted(tuple(r) for r in licenses.find_notices(df).collect())
    size = len(licenses.NoticeIndex(licenses.NOTICES).words[list(licenses.NOTICES).index("GPL-3.0 header")])
    assert got == [
        (0, "MIT", 1.0, 2, 7), (1, "Apache-2.0", 1.0, 0, 9), (2, "CC-BY-NC-4.0", 1.0, 1, 8), (2, "CC-BY-NC-4.0", 1.0, 9, 16),
        (6, "GPL-3.0 header", 1.0, 50_000, 50_000 + size),
    ]
    with pytest.raises(ValueError, match="fewer than"):
        licenses.find_notices(df, {"short": "two words"})


def test_license_variants_and_full_texts(spark):
    texts = {
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.", "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
        "LGPL-2.1 header": licenses.NOTICES["LGPL-2.1 header"], "GPL-2.0 header": licenses.NOTICES["GPL-2.0 header"],
        "MPL-2.0": licenses.NOTICES["MPL-2.0"], "CC-BY-NC-3.0 name": "under a Creative Commons Attribution-NonCommercial 3.0 license",
    }
    texts |= {name: f"Before. {text} After." for name, text in licenses.NOTICES.items() if name.endswith(" text")}
    unknown = ["This work is licensed under the GNU General Public License, version 7.", "Licensed under CC BY-SA 9.0.", "Released under the Fish License."]
    df = spark.createDataFrame(list(enumerate([*texts.values(), *unknown])), "doc_id bigint, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_notices(df).collect() if r.coverage == 1} == set(enumerate(texts))
    assert licenses.find_notices(df.where(f"doc_id >= {len(texts)}")).count() == 0


def test_full_texts_with_passages_added_and_left_out(spark):
    words = licenses.NOTICES["Apache-2.0 text"].split()
    half, extra = len(words) // 2, [f"extra{i}" for i in range(50)]
    texts = {
        "added": words[:half] + extra + words[half:], "left out": words[:half] + words[half + 60 :], "start left out": words[12:],
        "spread": [w for i, word in enumerate(words) for w in ([word, "new"] if i % 40 == 0 else [word])],
        "twice": words + extra + words[:half] + extra + words[half:], "half": words[:half],
    }
    df = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts.values())], "doc_id bigint, text string")
    found = [r for r in licenses.find_notices(df).collect() if r.license == "Apache-2.0 text"]
    assert sorted(r.doc_id for r in found) == [0, 1, 2, 3, 4, 4]
    assert all(r.coverage == 1 for r in found if r.doc_id in (0, 3, 4)) and all(0.9 < r.coverage < 1 for r in found if r.doc_id in (1, 2))


def test_alignment_counts_the_longest_common_subsequence():
    rng = np.random.default_rng(4)
    for _ in range(200):
        notice, text = rng.integers(0, 6, rng.integers(1, 12)), rng.integers(0, 6, rng.integers(0, 14))
        table = np.zeros((len(notice) + 1, len(text) + 1), int)
        for i, a in enumerate(notice):
            for j, b in enumerate(text):
                table[i + 1, j + 1] = table[i, j] + 1 if a == b else max(table[i, j + 1], table[i + 1, j])
        count, first, end = licenses.align(notice, text, 0, 30)
        assert count == table[-1, -1] and (not count or (text[first] in notice and text[end - 1] in notice and end - first >= count))


def test_alignment_with_changed_missing_and_added_words():
    notice = list(range(10))
    assert licenses.align(notice, [99, 0, 1, 2, 77, 4, 5, 6, 88, 7, 8, 9, 99], 1, 3) == (9, 1, 12)
    assert licenses.align(notice, [0, 1, 2, 3, 4, 6, 7, 8, 9], 0, 3) == (9, 0, 9)
    assert licenses.align(notice, [], 0, 3)[0] == 0
