"""URL rules against a plain version, and learned templates, on made-up URLs."""

from paddock.llm import url_filter

URLS = [
    None,
    "",
    "no scheme",
    "http://",
    "https://Example.COM/en/1?x=/fr/",
    "https://www.example.com/en/2#top",
    "https://blog.www.example.com/en/2",
    "http://notexample.com/en/",
    "http://com/en",
    "http://a.com",
    "http://x.net/es/5",
    "http://x.net/es",
    "http://x.net/fr/5?a://b.com/",
    "http://net/fr/",
    "http://x.org?u=http://y.com/",
    "http://ÄX.Org/é/" + "a/" * 30_000,
    "//a.net/es/",
]


def plain(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else "allow"


def test_rules_match_plain_version(spark, tmp_path):
    rows = [*enumerate(URLS), (4, URLS[4])]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = url_filter.run_judged_pages(spark, str(tmp_path)).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(((i, *plain(u)) for i, u in rows), key=str)


def test_templates_learn_from_labels(spark):
    rows = [(f"http://h.org/shop/{kind}/item-{i}x{chr(97 + i % 26)}{i}", kind == "pills") for kind in ("pills", "books") for i in range(30)]
    rows += [("http://h.org/shop/pills/item-7", None), ("http://h.org/shop/books/new-one", None), ("http://h.org/other/pills/1", None)]
    rows += [(f"http://h.org/{lang}/{i}", True) for lang in ("ab", "cd") for i in range(2)] + [("http://h.org/ab/99", None), ("http://h.org/xy/9", None)]
    df = spark.createDataFrame([(u, b, "old") for u, b in rows], "url string, bad boolean, verdict string")
    got = {r.url: r.verdict for r in url_filter.judge_urls(df, rules=[("allow", "elsewhere", "/")], bad="bad").collect()}
    assert got["http://h.org/shop/pills/item-7"] == "block"
    assert got["http://h.org/shop/books/new-one"] == got["http://h.org/other/pills/1"] == got["http://h.org/xy/9"] == "allow"
    assert got["http://h.org/ab/99"] == "block"
    assert url_filter.judge_urls(df.limit(0)).count() == 0


def test_labels_count_however_deep_the_path_forks(spark):
    deep = "/".join(["a"] * 3000)
    rows = [(f"http://h.org/{deep}/{kind}/{chr(97 + i)}", kind == "pills") for kind in ("pills", "books") for i in range(9)]
    df = spark.createDataFrame([*rows, (f"http://h.org/{deep}/pills/a?new", None), (f"http://h.org/{deep}", None)], "url string, bad boolean")
    got = {r.url: r.verdict for r in url_filter.judge_urls(df, rules=[("allow", "elsewhere", "/")], bad="bad").collect()}
    assert [v for u, v in got.items() if "pills" in u] == ["block"] * 10
    assert [v for u, v in got.items() if "pills" not in u] == ["allow"] * 10
