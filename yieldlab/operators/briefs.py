"""Plain-text quality briefs per work order, in English or Chinese.

Each brief is assembled from the work order's scorecard and its top failure
reasons with string functions; no language model is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Brief templates: work order, units, passed, failed, yield, mean 2.4G and 5G
# throughput, alert level and failure reasons, in that order.
TEMPLATES = {
    "en": ("Work order %s quality brief: %d units tested, %d passed, %d failed, "
           "yield %s%%. Mean throughput 2.4G %s Mbit/s, 5G %s Mbit/s. Alert level: %s. "
           "Top failure reasons: %s."),
    "zh": ("工单 %s 质量简报：共测试 %d 台，通过 %d 台，失败 %d 台，良率 %s%%。"
           "平均吞吐量 2.4G %s Mbit/s，5G %s Mbit/s。告警等级：%s。主要失败原因：%s。"),
}
NO_FAILURES = {"en": "none", "zh": "无"}


def work_order_briefs(scorecard: DataFrame, fails_text: DataFrame) -> DataFrame:
    """One row per (work_order, lang) with alert level, failure text and the brief.

    ``fails_text`` has (work_order, fails_text) for work orders with failures;
    others get an empty failure text. Work orders match null-safely.
    """
    joined = scorecard.join(fails_text, scorecard["work_order"].eqNullSafe(fails_text["work_order"]),
                            "left").select(scorecard["*"], fails_text["fails_text"])
    rows = joined.select("*", F.explode(F.array(*[F.lit(k) for k in TEMPLATES])).alias("lang"))
    ft = F.coalesce(F.col("fails_text"), F.lit(""))

    def num(c: str):
        return F.when(F.col(c).isNull(), "n/a").otherwise(F.format_string("%.2f", F.col(c)))

    def brief(lang: str):
        shown = F.when(ft == "", F.lit(NO_FAILURES[lang])).otherwise(ft)
        return F.format_string(TEMPLATES[lang], F.coalesce(F.col("work_order"), F.lit("(none)")),
                               "total", "passed", "failed", num("yield_pct"),
                               num("avg_24g"), num("avg_5g"), F.col("alert_level"), shown)

    text = F.when(F.col("lang") == "en", brief("en")).otherwise(brief("zh"))
    return rows.select("work_order", "lang", "alert_level", ft.alias("fails_text"), text.alias("brief"))
