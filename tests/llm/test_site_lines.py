from __future__ import annotations

from collections import Counter, defaultdict

from ridelake.llm.site_lines import drop_boilerplate_lines


def page(*lines: str) -> str:
    return ("<html><head><script>var a = '<p>no</p>';</script></head><body><!-- no -->"
            + "".join(f"<p class=x>{line}</p>" for line in lines) + "</body></html>")


def test_drops_what_a_site_repeats(spark):
    texts = {}
    for i in range(40):
        host = "A.example.com" if i % 2 else "b.example.com"
        texts[i] = (f"http://{host}/{i}", [f"own {i}", "menu" if i % 2 or i < 4 else f"m{i}", "sale" if i % 10 == 1 else "x", "x"])
    rows = [(i, url, page(*lines), "clash") for i, (url, lines) in texts.items()]
    rows += [(100, "no address", page("menu"), None), (101, None, page("menu"), None), (102, "http://b.example.com", None, None),
             (103, "http://b.example.com", "", None)]
    got = {r.page_id: r for r in drop_boilerplate_lines(
        spark.createDataFrame(rows, "page_id bigint, url string, html string, host string"), 0.3, 3).collect()}
    by_host = defaultdict(list)
    for url, lines in texts.values():
        by_host[url.split("/")[2].lower()].append(set(lines))
    by_host["b.example.com"] += [set(), set()]
    for i, (url, lines) in texts.items():
        pages = by_host[url.split("/")[2].lower()]
        having = Counter(x for p in pages for x in p)
        kept = [x for x in lines if not (having[x] >= 3 and having[x] > 0.3 * len(pages))]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), 4, 4 - len(kept))
    assert got[100].text == got[101].text == "menu" and got[100].host is None
    assert got[102].text == got[103].text == "" and got[102].n_lines == 0


def test_empty_table(spark):
    assert drop_boilerplate_lines(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
