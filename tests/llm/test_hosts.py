"""Distrust between hosts, on made-up pages."""

from yieldlab.llm.hosts import judge_urls


def test_distrust_reaches_every_host_that_links_to_a_blocked_one(spark):
    link = '<a href="http://bad.net/">'
    pages = [(0, "http://bad.net/es/", None), (1, "http://half.net/es/", None), (2, "http://half.net/en/", None),
             *((10 + i, f"http://friend{i}.org/", link) for i in range(50)), (70, "http://apart.org/", None),
             (71, "http://hub.org/", link + '<a href="http://apart.org/">' * 19)]
    got = {r["page_id"]: r for r in judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "net/es/")]).collect()}
    assert {i for i, r in got.items() if r["verdict"] == "block"} == {0, 1, 2, *range(10, 60)}
    assert got[0]["distrust"] == 1 and got[2]["distrust"] == 0.5 and abs(got[10]["distrust"] - 0.85) < 1e-9
    assert abs(got[71]["distrust"] - 0.85 / 20) < 1e-9
