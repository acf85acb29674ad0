import xxhash

from lakeshore.llm.url_filter import judge_urls, open_rules, probe, write_rules

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_and_parts(spark):
    wanted = {
        "http://a.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/2#top": ("example.net", "/de/2", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://www.example.com/de/": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "http://x.org/fr/?": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.org?/fr/": ("x.org", "", None, "allow"),
        "x.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a://b://c.net/": ("b:", "//c.net/", None, "allow"),
        "http://É.net/é\n/": ("É.net", "/é\n/", "net/", "block"),
    }
    urls = spark.createDataFrame([(u, "old") for u in wanted] * 2, "url string, host string")
    got = judge_urls(urls, RULES).collect()
    assert len(got) == 2 * len(wanted)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == wanted


def test_no_rules_and_no_rows(spark):
    urls = spark.createDataFrame([("http://a.net/",)], "url string")
    assert judge_urls(urls, {}).first().verdict == "allow"
    assert judge_urls(urls.limit(0), RULES).collect() == []


def test_equal_digests_are_told_apart():
    # Two files with the same rules have names of their own.
    assert write_rules(RULES) != write_rules(RULES)
    digests, starts, text = open_rules(write_rules({"a/": "block", "b/": "allow"}))
    same = digests.copy()
    same[:] = xxhash.xxh64_intdigest("b/")
    assert probe([b"b/"], same, starts, text) == ["allow"]
    assert probe([b"c/", b"a/"], digests, starts, text) == [None, "block"]
