"""Main text, web archives, neighbours and embedding groups on small built
rows, against hand-written text, an exact round trip and brute force."""

import hashlib
import time

import numpy as np
from pyspark.sql import functions as F

from trialscope.llm import embedding_groups, html, neighbours, warc

PAGES = "page_id long, url string, html string, text string"


def test_main_text_follows_the_host(spark):
    page = '<body><div class="menu"><a>Home</a></div><div class="post-{0}"><p>Tom &amp; <b>Ann</b> {1}<p>end</div><div class="zone">{2}</div>'
    long, short = "walk " * 40, "stay"
    rows = [(i, f"https://h.example/{i}", page.format(i, long, "note"), "clash") for i in range(8)]
    rows += [
        (8, "https://h.example/8", page.format(8, short, "a long note " * 20), "clash"),
        (9, None, "<article><h1>T</h1><script>x</script><p>a\n b</article><footer>f</footer>", ""),
        (10, "https://h.example/x", None, None),
        (None, "no url", "a < b <unclosed", None),
        (11, "https://o.example/", "<nav>only</nav>", None),
    ]
    got = {r.page_id: r for r in html.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[0].text == "Tom & Ann " + long + "end"
    assert got[8].text == "Tom & Ann stay end" and got[8].n_chars == 18
    assert got[9].text == "T a b" and got[10].text == got[11].text == ""
    assert got[None].text.startswith("a < b")
    assert html.main_text(spark.createDataFrame([], PAGES)).isEmpty()


def texts(spark, pages):
    rows = [(i, f"https://h{i}.example/", page, None) for i, page in enumerate(pages)]
    return [r.text for r in html.main_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


def test_main_text_takes_the_whole_article(spark):
    long = "walk " * 40
    assert texts(spark, [
        f'<article><h1>Title</h1><div class="entry"><p>Lead</p><div class="text"><p>{long}</div></div></article><div>x</div>',
        f'<body><section><div class="intro">Intro</div><div class="body"><p>{long}</div></section><div>x</div>',
        f'<body><div><div class="body"><p>{long}</div><ul><li><a>Other page</a></ul></div>',
    ]) == [f"Title Lead {long}".strip(), f"Intro {long}".strip(), long.strip()]


def test_main_text_in_forms(spark):
    long = "walk " * 40
    search = "<form><label>Find</label> in all pages <input></form>"
    assert texts(spark, [
        f"<body><form><nav>Home</nav><article><h1>Title</h1><p>{long}</article><label>Name</label><button>Go</button></form>",
        f"<body><form><div><p>{long}<p><label>Name</label><select><option>1</select></div></form>",
        f"<body><div><p>{long}</p>{search}</div>",
    ]) == [f"Title {long}".strip(), long.strip(), long.strip()]


def test_archives_round_trip(spark, scratch_dir):
    texts = ["é" * 30_000, "same " * 40, "same " * 40, "short", "short", None, ""]
    rows = [(i, f"https://h.example/ü {i}", t, None) for i, t in enumerate(texts)]
    got = {r.page_id: r for r in warc.archived_pages(spark.createDataFrame(rows, PAGES), f"{scratch_dir}/a").collect()}
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 1) if i == 2 else ("response", None))


def vectors(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 16))
    x[300:340] = x[0] + rng.normal(size=(40, 16)) * 0.05
    x[340:360] = x[1]
    rows = [(i, v.tolist(), i % 2 if i < 300 else i % 3 % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, [None] + [1.0] * 15, 1), (904, x[0].tolist(), None)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), x, [r[2] for r in rows]


def test_neighbours_match_brute_force(spark):
    table, x, _ = vectors(spark)
    x = np.vstack([x, x[0]])
    ids = np.array([*range(600), 904])
    hits = total = 0
    for query, rows in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).toPandas().groupby("query_id"):
        scores = (x * x[ids == query][0]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        hits += len(set(ids[order]) & set(rows["vec_id"]))
        total += 10
        assert sorted(rows["rank"]) == list(range(1, 11))
        assert np.allclose(rows["score"], [scores[ids == v][0] for v in rows["vec_id"]])
    assert total == 300 and hits >= 0.9 * total
    assert neighbours.nearest(table.limit(0), F.lit(True)).isEmpty()


def test_embedding_groups_match_all_pairs(spark):
    table, x, labels = vectors(spark)
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    root = np.arange(600)
    for _ in range(20):
        root = np.minimum(root, np.where(near, root, 600).min(axis=1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_groups.linked(table).collect()}
    assert len(got) == 605 and all(got[i] == (0, i, True) for i in range(900, 905))
    assert all(got[i] == (near[i].sum(), root[i], root[i] == i) for i in range(600))
    assert embedding_groups.linked(table.limit(0)).isEmpty()


def test_main_text_keeps_articles_in_odd_wrappers(spark):
    text = "One long paragraph of the article. " * 12
    wrapped = [
        '<div title="hidden gem">{}</div>', '<div aria-hidden="false">{}</div>', '<div data-hidden=1>{}</div>',
        '<div class="layout-sidebar-right"><article>{}</article><div class="sidebar">Other stories of the week</div></div>',
        '<div class="elementor-widget-text">{}</div>', '<svg class="i"/><div>{}</div>', '<svg a="/>" b/><div>{}</div>',
        '<svg-icon></svg-icon><div>{}</div>', '<button-group></button-group><div>{}</div>', "<div>" * 40_000 + "{}",
        '<article>{}<div class="comments"><article>' + "I like it. " * 200 + "</article></div></article>",
        '<div hidden>secret</div><div>{}</div><svg><text>drawn</text></svg><button>Press</button>',
    ]
    rows = [(i, f"https://h{i}.example/", f"<body>{w.format(f'<p>{text}</p>')}", "") for i, w in enumerate(wrapped)]
    got = {r.page_id: r.text for r in html.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: text.strip() for i in range(len(wrapped))}


def test_deep_pages_take_little_time():
    started = time.perf_counter()
    page = html.Page("<div>" * 40_000 + "text" + "</p></section>" * 40_000)
    assert page.text(page.best_path()) == "text" and time.perf_counter() - started < 2
