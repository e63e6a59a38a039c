"""URL parts, rule precedence and the learned verdicts on held-out examples. All URLs are made up."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from commerce_marts.llm import url_filter as u

RULES = [u.Rule("com", "/", "allow"), u.Rule("shop.com", "/en/", "block"), u.Rule("www.shop.com", "/en/", "allow"), u.Rule("net", "/es/", "block")]


def test_parts_and_rules(spark):
    rows = {
        "HTTPS://M.Shop.COM/en/A?x=/es/": ("m.shop.com", "/en/A", "shop.com/en/"),
        "http://www.shop.com/en/1#top": ("www.shop.com", "/en/1", "www.shop.com/en/"),
        "http://myshop.com/en/": ("myshop.com", "/en/", "com/"),
        "http://shop.com": ("shop.com", "", None),
        "http://a.net/es/://b.com/": ("a.net", "/es/://b.com/", "net/es/"),
        "no-scheme.com/en/": ("", "", None), "": ("", "", None), None: ("", "", None), "://": ("", "", None),
        "http://a.org/" + "es/" * 20_000: ("a.org", "/" + "es/" * 20_000, None),
    }
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(rows)], "page_id long, url string, host string")
    model = u.learn(u.read_examples(spark))
    got = {r.page_id: r for r in u.judge_urls(pages, RULES, model).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(rows))] == list(rows.values())
    assert {r.verdict for r in got.values()} <= {"allow", "block"} and got[1].verdict == "allow" and got[0].verdict == "block"
    assert u.judge_urls(pages.limit(0), [], model).count() == 0


def test_grams_of_short_and_very_long_urls(spark):
    paths = ["", "/é😀x", "/" + "a-b/" * 50_000]
    rows = spark.createDataFrame([("h", path) for path in paths], "host string, path string")
    cut = lambda text: [text[i : i + n] for n in u.GRAMS for i in range(max(1, len(text) - n + 1))]
    found = {r.path: r.grams for r in u._with_grams(rows).collect()}
    assert found == {path: cut(f"^h {path}$") for path in paths}


def test_held_out_accuracy(spark):
    examples = u.read_examples(spark).withColumn("held", F.pmod(F.xxhash64("url"), F.lit(4)) == 0)
    held = examples.where("held").select("url", F.col("label").alias("page_id"))
    judged = u.judge_urls(held, [], u.learn(examples.where("not held"))).collect()
    assert sum(r.page_id == r.verdict for r in judged) >= 0.8 * len(judged)


def test_urls_are_judged_in_a_session_that_has_observed_a_table(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    pages = spark.createDataFrame([(1, "http://shop.com/en/")], "page_id long, url string")
    assert [r.verdict for r in u.judge_urls(pages, RULES, u.learn(u.read_examples(spark))).collect()] == ["block"]
