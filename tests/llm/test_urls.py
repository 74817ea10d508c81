import time

from stationstats.llm.queries import page_labels
from stationstats.llm.urls import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}


def verdicts(spark, urls, labels=()):
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, shape string")
    known = spark.createDataFrame(list(labels), "id long, good boolean")
    out = judge_urls(pages, known, RULES)
    assert out.columns == ["page_id", "url", "shape", "host", "path", "rule", "template", "verdict"]
    return {r["page_id"]: r for r in out.collect()}


def test_parts_and_rules(spark):
    want = {
        None: ("", "", None), "no url": ("", "", None), "http://": ("", "", None), "x://A.NET": ("a.net", "", None),
        "http://a.net/": ("a.net", "/", "net/"), "http://net/x#y?z": ("net", "/x", "net/"), "http://planet/": ("planet", "/", None),
        "http://m.Example.net/en/1?q=/a": ("m.example.net", "/en/1", "example.net/en/"), "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "https://example.com/de/a://b": ("example.com", "/de/a://b", "example.com/de/"), "s://é.org?x=1": ("é.org", "", None),
    }
    got = verdicts(spark, list(want))
    assert [(r["host"], r["path"], r["rule"]) for _, r in sorted(got.items())] == list(want.values())
    assert all(r["verdict"] == RULES.get(r["rule"], "allow") for r in got.values())


def test_bad_branch_is_blocked_and_similar_ones_merge(spark):
    urls = [f"http://a.org/{part}/{name}{i}" for part in ("news", "blog", "spam") for i in range(40) for name in ("", "x")]
    urls += ["http://b.org/spam/1"] * 2
    got = verdicts(spark, urls, [(i, "/spam/" not in u) for i, u in enumerate(urls) if i % 2])
    for i, u in enumerate(urls):
        bad = u.startswith("http://a.org/spam/")
        assert (got[i]["verdict"], got[i]["template"]) == (("block", "/spam/*") if bad else ("allow", "/*/*")) or "b.org" in u, u
    assert got[len(urls) - 1]["verdict"] == "allow"  # one bad label does not decide


def test_empty_table(spark):
    assert verdicts(spark, []) == {}


def test_bad_branch_below_many_levels_is_blocked(spark):
    urls = [f"http://a.org/a/b/c/d/e/{part}/{i}" for part in ("news", "spam") for i in range(40)] + ["http://a.org/a"]
    got = verdicts(spark, urls, [(i, "/spam/" not in u) for i, u in enumerate(urls)])
    assert all(got[i]["verdict"] == ("block" if "/spam/" in u else "allow") for i, u in enumerate(urls))


def test_bad_branch_among_many_is_blocked(spark):
    names = [f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    urls = [f"http://a.org/{name}/{i}" for name in names for i in range(20)]
    got = verdicts(spark, urls, [(i, "/cc/" not in u) for i, u in enumerate(urls)])
    assert all(got[i]["verdict"] == ("block" if "/cc/" in u else "allow") for i, u in enumerate(urls))


def test_labels_follow_the_document_that_a_page_shows(spark):
    pages = spark.createDataFrame([
        (1, "http://a.org/en/2.html?page=1", "<p>two <b>red</b> apples</p>"), (2, "http://a.org/en/1#top", "<p>one green pear</p>"),
        (3, "http://a.org/en/1", "<p>something else</p>"), (4, "http://a.org/en", "<p>one green pear</p>")], "page_id long, url string, html string")
    docs = spark.createDataFrame([(1, "One green pear."), (2, "Two red apples.")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, page_labels(pages, docs, labels).collect())) == [(1, False), (2, True)]


def test_labels_count_all_words_of_long_texts(spark):
    words = [f"word{i}" for i in range(200)]
    # Each page lacks other words of the document: odd ones 41 of them, even ones 40.
    pages = spark.createDataFrame([(n, "http://a.org/1", " ".join((words[n * 9:] + words[:n * 9])[40 + n % 2:])) for n in range(20)],
                                  "page_id long, url string, html string")
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert sorted(r["id"] for r in page_labels(pages, docs, labels).collect()) == list(range(0, 20, 2))


def test_very_long_paths_take_no_step_a_segment(spark):
    long = "/".join(["deep"] * 10_000)
    urls = [f"http://a.org/{long}/{end}" for end in ("one", "two", "two/more")] + ["http://a.org/x", "http://b.org/" + long]
    start = time.monotonic()
    got = verdicts(spark, urls, [(0, False)])
    assert [got[i]["template"] for i in (3, 4)] == ["/*", "/" + long] and len(got) == 5
    assert time.monotonic() - start < 30


def test_only_documents_that_a_page_names_are_moved(spark):
    pages = spark.createDataFrame([(1, "http://a.org/7", "red pear")], "page_id long, url string, html string")
    docs = spark.range(1000).selectExpr("id AS doc_id", "'red pear' AS text")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    found = page_labels(pages, docs, labels)
    assert [tuple(r) for r in found.collect()] == [(1, True)]
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
