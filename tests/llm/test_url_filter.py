import random

from marquee.llm import url_filter
from tests.llm import brute
from tests.llm.texts import ordered


def test_verdicts_match_definition(spark):
    rng = random.Random(1)
    hosts = ["example.org", "EXAMPLE.org", "a.example.org", "notexample.org", "org", "x.com", "com",
             "com.net", "", "."]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?x#y", "/fr/a", "/de/", "?/es/", "#/es/", "/DE/"]
    urls = [None, "", "no scheme", "://", "http://a.org/\nline", "http://x.com/fr/://y.org/"]
    urls += [f"{rng.choice(['http', '', 'ftp'])}://{rng.choice(hosts)}{rng.choice(paths)}"
             for _ in range(400)]
    pages = [(n // 2, u, 1) for n, u in enumerate(urls)]
    more = [("a.example.org", "/e", "block"), ("net", "/", "block"), ("example.org", "/fr/", "allow")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, key int")
    for rules in (url_filter.RULES, url_filter.RULES + more, url_filter.RULES[:1]):
        got = url_filter.judge_urls(
            table, spark.createDataFrame([*rules, (None, "/", "block")],
                                         "host string, path string, verdict string"))
        assert ordered(got.collect()) == ordered((p, *brute.verdict(u, rules)) for p, u, _ in pages)
    assert url_filter.judge_urls(table.limit(0), spark.createDataFrame(
        url_filter.RULES, "host string, path string, verdict string")).count() == 0


def test_cascade_tells_every_key_of_the_corpus(spark):
    universe = spark.range(3000).selectExpr("concat('k', id) as key")
    listed = spark.range(0, 3000, 7).selectExpr("concat('k', id) as key")
    levels = url_filter.build_cascade(listed, universe)
    assert len(levels) > 1
    told = universe.where(url_filter.in_cascade(universe.key, levels)).collect()
    assert sorted(r.key for r in told) == sorted(r.key for r in listed.collect())
