from __future__ import annotations

from meterworks.llm.url_filter import filter_urls


def test_longest_fitting_rule_decides(documents):
    cases = {"https://Example.ORG/es/a": ("example.org/es/", "block"), "http://a.example.org/en/12?x": ("example.org/en/1", "block"),
             "http://example.org/en/2": ("org/", "allow"), "http://shop.com/fr/": ("com/fr/", "allow"),
             "http://shop.com/de/x#y": ("com/de/", "block"), "http://other.org/es/": ("org/", "allow")}
    got = {r.page_id: r for r in filter_urls(documents(list(enumerate(cases)), "page_id long, url string")).collect()}
    for i, (rule, verdict) in enumerate(cases.values()):
        assert (got[i].rule, got[i].verdict) == (rule, verdict)
    assert (got[0].host, got[0].path) == ("example.org", "/es/a")


def test_models_judge_urls_beyond_the_rules(documents):
    ruled = [f"http://site{i}.org/science/article-{i}" for i in range(40)]
    ruled += [f"http://shop{i}.com/de/casino-bonus-{i}" for i in range(40)]
    free = ["http://place.net/science/article-9", "http://place.net/casino-bonus-9"]
    odd = [None, "", "no scheme", "http://", "http://x", free[0]]
    rows = list(enumerate(ruled + free + odd))
    got = {r.page_id: r for r in filter_urls(documents(rows, "page_id long, url string")).collect()}
    assert len(got) == len(rows)
    assert [got[80].verdict, got[81].verdict, got[87].verdict] == ["allow", "block", "allow"]
    assert all((got[i].host, got[i].path, got[i].rule) == ("", "", None) for i in (82, 83, 84, 85))
    assert {r.verdict for r in got.values()} == {"allow", "block"}
    assert filter_urls(documents([], "page_id long, url string")).collect() == []


def test_models_read_query_strings_and_urls_without_scheme(documents):
    ruled = [f"http://site{i}.org/page?topic=science-{i}" for i in range(40)]
    ruled += [f"http://shop{i}.com/de/page?topic=casino-{i}" for i in range(40)]
    free = ["http://place.net/page?topic=science-9", "http://place.net/page?topic=casino-9", "topic=science-9", "topic=casino-9"]
    got = {r.page_id: r.verdict for r in filter_urls(documents(list(enumerate(ruled + free)), "page_id long, url string")).collect()}
    assert [got[i] for i in range(80, 84)] == ["allow", "block", "allow", "block"]
