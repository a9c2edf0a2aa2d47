"""URL parts, rules and the learned verdict."""

import zlib

from pyspark.sql import functions as F

from cardledger.llm import url_filter
from cardledger.llm.queries import URL_RULES, judged_pages
from compare import data_dir

PARTS = {None: ("", ""), "": ("", ""), "no scheme.com/x": ("", ""), "https://WWW.Ä.Com/Path?q#f": ("www.Ä.com", "/Path"),
         "http://a.net": ("a.net", ""), "x://b?c/d": ("b", ""), "http://c#/p": ("c", ""), "http://d/e://f/g": ("d", "/e://f/g"), "a\nb://h\n/p\nq": ("h\n", "/p\nq")}
RULED = {"http://com/": "com/", "http://xcom/": None, "http://a.com": None, "http://m.example.com/en/1": "example.com/en/",
         "http://m.www.example.com/en/1": "www.example.com/en/", "http://myexample.com/en/1": "com/", "https://a.net/fr/": "net/fr/", "https://a.net/fr": None}


def test_parts_and_longest_rule(spark):
    urls = spark.createDataFrame([(u, "clash") for u in [*PARTS, *RULED]], "url string, host string")
    rows = {r["row"]["url"]: r for r in url_filter.judged_urls(urls, URL_RULES, [0.0] * url_filter.WEIGHTS).collect()}
    assert {u: (rows[u]["host"], rows[u]["path"]) for u in PARTS} == PARTS
    assert {u: rows[u]["rule"] for u in RULED} == RULED
    assert rows["http://m.example.com/en/1"]["verdict"] == "block" and rows["http://a.com"]["verdict"] == "allow"


def test_model_recognises_urls_it_has_not_seen(spark):
    # made-up hosts: advertising and gambling sites against others
    bad, good = ("ads", "track", "casino", "free-bets"), ("news", "wiki", "garden", "school")
    urls = [(f"{w}{i % 7}.site{i}.org", f"/{i % 5}/page{i}", v) for v, names in (("block", bad), ("allow", good)) for i in range(60) for w in names]
    labelled = spark.createDataFrame(urls, "host string, path string, verdict string")
    held_out = F.crc32("host") % 5 == 0
    weights = url_filter.fit_url_model(labelled.filter(~held_out))
    tested = labelled.filter(held_out).select(F.concat(F.lit("http://"), "host", "path").alias("url"), F.col("verdict").alias("label"))
    judged = url_filter.judged_urls(tested, (), weights).select("row.label", "verdict").collect()
    assert len(judged) == sum(zlib.crc32(h.encode()) % 5 == 0 for h, _, _ in urls)
    assert sum(r["label"] == r["verdict"] for r in judged) >= 0.98 * len(judged)


def test_without_labels_everything_is_allowed(spark):
    urls = spark.createDataFrame([("http://a.org/x",), (None,)], "url string")
    weights = url_filter.fit_url_model(url_filter.labelled_by_rules(urls, URL_RULES))
    assert {r["verdict"] for r in url_filter.judged_urls(urls, URL_RULES, weights).collect()} == {"allow"}
    assert url_filter.judged_urls(urls.limit(0), URL_RULES, weights).count() == 0


def test_every_page_is_judged(spark):
    folder = data_dir("odd")
    rows = judged_pages(spark, folder)
    assert rows.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert rows.count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    verdicts = {r.host + "/": r.verdict for r in URL_RULES}
    assert all(r["verdict"] in ("allow", "block") and (r["rule"] != "com/" or r["verdict"] == verdicts["com/"]) for r in rows.collect())
