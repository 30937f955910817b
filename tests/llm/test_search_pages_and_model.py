import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from venuetally.llm import page_text, quality_model, vector_search


def test_search_equals_comparing_all(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 24))
    vectors = (centres[rng.integers(0, 9, 700)] + rng.normal(scale=0.1, size=(700, 24))).round(2)
    vectors[60:80] = vectors[59]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [float("nan")] * 24), (1100, [None] * 24), (1150, []), (1200, [1.0, 2.0]), (1201, [3.0, 1.0])]
    table = spark.createDataFrame(rows + odd + rows[:30], "vec_id long, embedding array<double>").repartition(5)
    got = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = np.floor(256 * vectors).astype(np.int64)
    want = {}
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:5]
        want[q] = [(n + 1, i, scores[i]) for n, i in enumerate(best)]
    want[1200] = [(1, 1201, 256 * 768 + 512 * 256)]
    assert {q: sorted(v) for q, v in got.items()} == want


def test_scores_beyond_a_long_are_the_nearest_long():
    big = np.full((1, 4), 2.0 ** 40)
    assert vector_search.inner_products(big, big).tolist() == [[(1 << 63) - 1]]
    odd = np.array([[2.0 ** 30 + 1, 1.0]])
    assert vector_search.inner_products(odd, odd).tolist() == [[(2 ** 30 + 1) ** 2 + 1]]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li>Home</ul></nav>
<div class="box">Read our letter</div><header>Site</header><article><h1>Title {0} &amp; more</h1><script>"</article>"</script>
<p><b>First  {0}<br><p>Second
line</b> {0}&eacute;</p><div class="ad">Buy</div><!-- x --><ul><li>one {0}<li>two</ul><section id="comments"><p>Nice!</p></section>
</article><footer>Bye</footer></body></html>"""
TEXT = "Title {0} & more\nFirst {0}\nSecond line {0}é\none {0}\ntwo"


def test_article_text_without_the_rest(spark):
    rows = [(i, "http://a.example/x", PAGE.format(i)) for i in range(12)]
    rows += [(20, None, None), (21, "nonsense", ""), (22, "http://b.example", "plain <b>te</b>xt &lt;"), (23, "http://b.example", "<p>cut off <a href=")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {i: TEXT.format(i) for i in range(12)} | {20: "", 21: "", 22: "plain text <", 23: "cut off"}
    assert page_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("hot_share", [1, page_text.HOT_SHARE])
def test_branches_that_all_pages_share_are_removed(spark, monkeypatch, hot_share):
    monkeypatch.setattr(page_text, "HOT_SHARE", hot_share)  # with 1, no host is hot
    page = "<body><div class='x1'><p>Read our letter</p></div><div class='x2'><p>Text {0}</p><p>Same</p></div></body>"
    rows = [(i, "http://c.example/", page.format(i)) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {i: f"Text {i}\nSame" for i in range(30)}


def test_hosts_of_near_copies_keep_their_articles(spark):
    page = "<body><div class='menu'>Menu {0}</div><div class='box'>Offer {0}</div><article><p>{1}</p></article></body>"
    text = lambda i: "Another story" if i == 7 else "The same story"
    plain = lambda i: "A correction" if i == 7 else "Read our letter"
    rows = [(i, "http://d.example/", page.format(i, text(i))) for i in range(40)]
    rows += [(100 + i, "http://e.example/", f"<body><div class='x1'>{plain(i)}</div><div class='x2'>Text {i}</div></body>")
             for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {i: text(i) for i in range(40)} | {100 + i: f"Text {i}" for i in range(200)} | {107: "A correction\nText 7"}


STORY = "<h1>Title</h1><p>A long story about the sea</p>"


@pytest.mark.parametrize("page", [
    f"<body class='has-sidebar'><article>{STORY}</article></body>",
    f"<body class='has-sidebar'><div>{STORY}</div></body>",
    f"<div class='content-sidebar-wrap'><article>{STORY}</article><div class='sidebar'>Top ten</div></div>",
    f"<div class='content-sidebar-wrap'><div>{STORY}</div><div class='sidebar'>Top ten</div></div>",
    f"<article><div class='content-sidebar-wrap'>{STORY}</div></article>",
    f"<main id='nav-target'><article class='post comments-open'>{STORY}</article></main>",
    f"<form id='page'><div class='menu'><a href='/'>{'Home ' * 30}</a></div><div>{STORY}</div></form>",
    f"<div>{STORY}</div><div id='comments'><article class='comment'>{'I disagree. ' * 30}</article></div>",
])
def test_names_of_wrappers_do_not_hide_the_article(page):
    assert page_text.main_text(page, set()) == "Title\nA long story about the sea"


@pytest.mark.parametrize("page, text", [
    ("<img alt=Tom's src=a.jpg><article><p>It's a long story</p></article>", "It's a long story"),
    ("""<article><div class="a"'><p>First</p></div><p>It's the second</p></article>""", "First\nIt's the second"),
    ("<article><p title='a > b'>One</p><p title=\"it's\">Two</p><p class = 'x' hidden>Three</article>", "One\nTwo\nThree"),
    ("<article><div class='share-price'>Shares fell by 3%</div><p>Text</p></article>", "Shares fell by 3%\nText"),
    (f"<article><p>Text</p><div class='social'><p>{'The social life of ants. ' * 5}</p></div></article>",
     "Text\n" + ("The social life of ants. " * 5).strip()),
    ("<article><p>A longer text</p><div class='social'>Follow us</div><div class='ad'>Buy</div></article>", "A longer text"),
])
def test_quotes_and_names_do_not_hide_text(page, text):
    assert page_text.main_text(page, set()) == text


def test_deeply_nested_pages_take_little_time():
    start = time.monotonic()
    assert page_text.main_text("<div>a " * 20_000, set()) == "\n".join("a" * 20_000)
    assert time.monotonic() - start < 20


def test_teasers_do_not_replace_the_text_beside_them():
    teasers = "".join(f"<article><h2><a href='/{i}'>Story {i}</a></h2><p>Read it</p></article>" for i in range(9))
    story = "A long story about the sea and the ships that sail on it."
    lines = [line for i in range(9) for line in (f"Story {i}", "Read it")]
    assert page_text.main_text(f"<div>{story}</div>{teasers}", set()).split("\n") == [story, *lines]
    assert page_text.main_text(f"<div>New</div>{teasers}", set()).split("\n") == lines


def test_classifier_on_held_out_labels(spark):
    good = lambda i: " ".join(f"the {w}{i} of a calm" for w in ("sea", "sky", "day") * 5)
    bad = lambda i: " ".join(f"BUY{i}!! NOW$$ {w}##" for w in ("WIN", "CASH", "FREE") * 5)
    rows = [(i, good(i) if i % 2 else bad(i)) for i in range(600)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(5, None), (7, 1)], "doc_id long, quality int")
    scored = quality_model.score(docs, quality_model.train(docs, labels)).withColumn("held_out", quality_model.held_out())
    rows = scored.collect()
    tested = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(tested) > 100 and all((r.score >= 0.7) == r.doc_id % 2 for r in tested)
    assert len({r.score for r in rows if r.doc_id >= 900}) == 1
    none = quality_model.train(docs, labels.limit(0))
    assert quality_model.score(docs.limit(2), none).select("score").distinct().first()[0] == 0.5


def test_pipeline_keeps_clean_documents(spark, data_dir):
    """All but the last stage return documents; the last one places what is left."""
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept and kept < {r.doc_id for r in docs.select("doc_id").collect()}
    assert sum(labels.get(i) == 0 for i in kept) <= 2
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).columns == docs.columns, name
