"""URL verdicts against SQL and plain Python, and vector search against brute force."""

import duckdb
import numpy as np
from tickgrid.llm import url_rules, vector_search

RULES = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/", "allow"), ("b.a.com", "/x/y", "block"), ("", "/q", "block"), (None, "/", "block")]
URLS = [
    "http://a.com/x/1", "https://B.A.com/x/1", "http://b.a.com/x/yes?z", "http://c.b.a.com/x/y", "http://com/", "http://xa.com/x/", "http://a.com", "ftp://a.com?x/",
    "a.com/x/", "", None, "http://org./q", "http:///q", "http://a.com/x/1", "u://v://w.com/", "http://a.com-b.com/x/#f",
]


def _verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fit = [(len(h + p), len(h), h + p, a) for h, p, a in RULES if h is not None and ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fit)[2:] if fit else (None, "allow")))


def test_verdicts_match_plain_python(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    got = url_rules.with_verdicts(pages, rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == [_verdict(u) for u in URLS]
    assert url_rules.with_verdicts(pages.where("false"), rules).count() == 0
    assert {r["verdict"] for r in url_rules.with_verdicts(pages, rules.where("false")).collect()} == {"allow"}


def test_page_verdicts_match_sql(spark, sf_dir):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW pages AS FROM '{sf_dir}/pages.parquet'")
        want = db.sql(url_rules.URL_VERDICTS_SQL).fetchall()
    assert sorted(map(tuple, url_rules.page_verdicts(spark, sf_dir).collect())) == sorted(want)


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(300)] + [(i, [1.0] * 6) for i in range(300, 340)]
    odd = [(400, None), (500, [1.0, None]), (600, [float("nan")] * 6), (None, [1.0] * 6), (700, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = vector_search.whole_components(table, "vec_id", "embedding", 1024)
    got = sorted(map(tuple, vector_search.top_k(vectors.where("id % 100 = 0"), vectors).collect()))
    whole = np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 400, 100):
        scores = whole @ whole[q] if q < 340 else []
        order = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:10]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(order, 1)]
    assert got == want
    few = vectors.where("id < 4")
    assert vector_search.top_k(few, few).count() == 12 and vector_search.top_k(few, few.where("false")).count() == 0
