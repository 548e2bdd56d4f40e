"""Boilerplate lines on small, made-up pages."""

import random

from pyspark.sql import functions as F

from paddock.llm import line_dedup


def brute(rows, share, least):
    pages, seen = {}, {}
    for site, text in {(s, t) for _, s, t in rows if t is not None}:
        pages[site] = pages.get(site, 0) + 1
        for line in {x.strip(" \t\r") for x in text.split("\n")} - {""}:
            seen[site, line] = seen.get((site, line), 0) + 1
    out = []
    for key, site, text in rows:
        lines = text.split("\n") if text is not None else []
        most = share * pages.get(site, 0) + 1.96 * (share * (1 - share) * pages.get(site, 0)) ** 0.5
        kept = [x for x in lines if seen.get((site, x.strip(" \t\r")), 0) <= max(most, least - 1)]
        out.append((key, None if text is None else "\n".join(kept), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_lines_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(0, "a", None), (1, "a", ""), (2, None, "menu\nmenu"), (3, "a", "\n\n menu \r\nlast"), (3, "a", "\n\n menu \r\nlast")]
    for i in range(120):
        site = rng.choice(["a", "a", "b", None])
        lines = [f"own {i}", *rng.choices([f"shared {k}" for k in range(40)], k=3), *(["menu"] if rng.random() < 0.6 else [])]
        rows.append((10 + i, site, "\n".join(rng.sample(lines, len(lines)))))
    rows += [(500 + i, "b", "a copied page\nof two lines") for i in range(60)]
    rows.append((900, "b", "\n".join(f"line {i}" for i in range(50_000)) + "\nmenu"))
    docs = spark.createDataFrame([(k, s, t, 1, 2) for k, s, t in rows], "doc_id long, source string, text string, site int, line int")
    got = line_dedup.drop_boilerplate(docs, "source", "text", 0.1, 5)
    assert got.columns == [*docs.columns, "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_dropped) for r in got.collect()), key=str) == brute(rows, 0.1, 5)
    assert got.where("n_dropped > 0").count() > 50
    assert line_dedup.drop_boilerplate(docs.limit(0), "source", "text").count() == 0


def test_share_decides_on_small_sites(spark):
    rows = [(site * 100 + i, f"site {site}", f"menu\nown {site} {i}" + "\nseldom" * (i < 2)) for site in (1, 2, 3, 9, 24) for i in range(site)]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, site string, text string"), "site", "text").collect()
    for r in got:
        site, i = divmod(r.doc_id, 100)
        want = ["menu"] * (site < 3) + [f"own {site} {i}"] + ["seldom"] * (i < 2)
        assert r.text.split("\n") == want


def test_two_versions_of_an_article_keep_their_text(spark):
    article = "\n".join(f"sentence {i}" for i in range(20))
    rows = [(i, "small", article + f"\nversion {i}" if i < 2 else f"page {i}", 7) for i in range(10)]
    rows += [(100 + i, "large", "menu\n" * (i < 8) + f"page {i}", 7) for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, site string, text string, n_dropped int")
    got = line_dedup.drop_boilerplate(docs, "site", "text", dropped="gone").collect()
    assert {r.doc_id for r in got if r.gone} == set(range(100, 108)) and {r.n_dropped for r in got} == {7}


def test_page_text_and_host(spark):
    html = "<head><style>p{}</style><title>T &amp; x</title></head><body><ul><li><a href='/a'>one</a><li>two</ul><p>a <b>bold</b>\nword<br>end</p><script>x='</p>'</script>"
    df = spark.createDataFrame([(html, "http://WWW.A.com?x://b"), (None, None), ("", "no scheme")], "html string, url string")
    got = df.select(line_dedup.html_lines(F.col("html")), line_dedup.url_host(F.col("url"))).collect()
    assert got[0][0].split("\n")[:5] == ["T &amp; x", "one", "two", "a bold word", "end"]
    assert [r[1] for r in got] == ["www.a.com", "", ""]
