"""Work-order briefs carry every scorecard figure and the ranked failure reasons."""

from yieldlab.plans import reports


def test_briefs_contain_scorecard(spark, data_root):
    d = f"{data_root}/sf0.1"
    cards = {r["work_order"]: r for r in reports.work_order_scorecard(spark, d).collect()}
    reasons = {}
    for r in reports.top_fail_reasons(spark, d).collect():
        reasons.setdefault(r["work_order"], []).append(r)
    briefs = reports.work_order_briefs(spark, d).collect()
    assert len(briefs) == 2 * len(cards)
    for b in briefs:
        c = cards[b["work_order"]]
        ranked = sorted(reasons.get(b["work_order"], []), key=lambda r: r["rank"])
        assert b["fails_text"] == ", ".join(f"{r['fail_reason']}({r['units']} units)" for r in ranked)
        assert b["alert_level"] == c["alert_level"]
        for part in (str(c["total"]), str(c["passed"]), str(c["failed"]), f"{c['yield_pct']:.2f}",
                     c["alert_level"], b["fails_text"]):
            assert part in b["brief"]
        for avg in (c["avg_24g"], c["avg_5g"]):
            if avg is not None:
                assert f"{avg:.2f}" in b["brief"]
        if b["work_order"] is not None:
            assert b["work_order"] in b["brief"]


def test_missing_mean_is_spelled_out(spark):
    from yieldlab.operators.briefs import work_order_briefs

    card = spark.createDataFrame(
        [("W1", 2, 1, 1, 50.0, None, 400.0, "ok")],
        "work_order string, total int, passed int, failed int, yield_pct double, avg_24g double, avg_5g double, "
        "alert_level string")
    none = spark.createDataFrame([], "work_order string, fails_text string")
    brief = {r["lang"]: r["brief"] for r in work_order_briefs(card, none).collect()}
    assert "2.4G n/a Mbit/s, 5G 400.00 Mbit/s" in brief["en"]
