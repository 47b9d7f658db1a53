import pytest

from candlewick.llm.url_filter import address_rule, host_word_rule, judge_urls

RULES = [address_rule("allow", "org/"), address_rule("block", "example.org/es/"),
         address_rule("block", "example.org/en/1"), address_rule("allow", "com/fr/"),
         address_rule("block", "com/de/"), host_word_rule("casino")]

CASES = {
    "http://a.example.org/es/5": ("a.example.org", "/es/5", "example.org/es/", "block"),
    "http://example.org/en/17?x=://b": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://notexample.org/es/5": ("notexample.org", "/es/5", "org/", "allow"),
    "HTTP://EXAMPLE.ORG/ES/5#top": ("example.org", "/ES/5", "org/", "allow"),
    "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
    "https://x.com/de": ("x.com", "/de", None, "allow"),
    "https://x.org": ("x.org", "", None, "allow"),
    "https://org/a\nb": ("org", "/a\nb", "org/", "allow"),
    "https://win-casino.net/a": ("win-casino.net", "/a", None, "block"),
    "https://casino.org/a": ("casino.org", "/a", "org/", "allow"),
    "https://É.com?q": ("É.com", "", None, "allow"),
    "no scheme.org/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://" + "a." * 30_000 + "org/": ("a." * 30_000 + "org", "/", "org/", "allow"),
}


def test_verdicts(spark):
    pages = spark.createDataFrame([(url, "clash") for url in [*CASES, None]], "url string, rule string")
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == len(CASES) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == CASES


def test_same_verdicts_as_trying_every_rule(spark):
    hosts = ["example.org", "a.example.org", "org", "b.com", "com", "xorg", "de.net"]
    paths = ["", "/", "/es", "/es/", "/es/x", "/en/1", "/en/21", "/fr/", "/de/de/", "/fr"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths]
    plain = [("org", "/"), ("example.org", "/es/"), ("example.org", "/en/1"), ("com", "/fr/"), ("com", "/de/")]
    want = {f"https://{h}{p}": max((a + b for a, b in plain if (h == a or h.endswith("." + a)) and p.startswith(b)),
                                   key=len, default=None) for h in hosts for p in paths}
    rows = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), RULES).collect()
    assert {r.url: r.rule for r in rows} == want


def test_empty_table_and_rule_without_words(spark):
    empty = spark.createDataFrame([], "url string")
    assert judge_urls(empty, RULES).count() == 0
    with pytest.raises(ValueError):
        judge_urls(empty, [address_rule("block", "/")])
