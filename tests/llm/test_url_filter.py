"""URL parts, rules and learned verdicts on made-up pages."""

from __future__ import annotations

from opinio.llm.jobs import URL_RULES
from opinio.llm.url_filter import UNWANTED, filter_urls


def test_rules_segments_and_verdicts(spark):
    text = "<p class='x'>" + "cheap pills garden news daily " * 5 + "</p>"
    urls = [(None, "", "", None), ("no scheme", "", "", None), ("http://A.Org/x?y", "a.org", "/x", "org/"),
            ("http://org", "org", "", None), ("x://example.org/es/1#a", "example.org", "/es/1", "example.org/es/"),
            ("http://b.example.org/en/12", "b.example.org", "/en/12", "example.org/en/1"),
            ("http://notexample.org/es/", "notexample.org", "/es/", "org/"), ("http://x.com/de/1", "x.com", "/de/1", "com/de/"),
            ("http://x.com/fr/1", "x.com", "/fr/1", "com/fr/"), ("http://a://b/c", "a:", "//b/c", None),
            ("http://cheappills.net/a", "cheappills.net", "/a", None), ("http://cheappills.net/a", "cheappills.net", "/a", None)]
    urls += [(f"http://gardennews.net/{i}", "gardennews.net", f"/{i}", None) for i in range(20)]
    urls += [(f"http://pillscheap{'x' * (i % 3)}.net/a/{i}", f"pillscheap{'x' * (i % 3)}.net", f"/a/{i}", None) for i in range(20)]
    rows = [(i, u[0], text if i else None, "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: r for r in filter_urls(pages.drop("host"), URL_RULES).collect()}
    assert len(found) == len(urls)
    for i, (_, host, path, rule) in enumerate(urls):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
    assert found[10].host_words[:2] == ["cheap", "pills"] and found[12].host_words[:2] == ["garden", "news"]
    assert [found[i].verdict for i in (4, 5, 7)] == ["block"] * 3 and found[2].verdict == found[8].verdict == "allow"
    assert {found[i].verdict for i in range(12, 32)} == {"allow"} and {found[i].verdict for i in range(32, 52)} == {"block"}
    assert filter_urls(pages.limit(0), URL_RULES).count() == 0


def test_unwanted_words_stay_whole_in_any_text(spark):
    # Made-up text of the parts that the words could be split into, and of none of the words.
    text = ("c as in o w arez tor rent bet ting por n es cort via gra pill s ad ult xx x garden " + "the " * 1000) * 4
    hosts = [*UNWANTED, *(f"garden{w}" for w in UNWANTED)]
    pages = spark.createDataFrame([(i, f"http://{h}.net/", text) for i, h in enumerate(hosts)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.host_words for r in filter_urls(pages, []).collect()}
    for i, word in enumerate(UNWANTED):
        assert found[i][0] == word and found[i + len(UNWANTED)][:2] == ["garden", word]
