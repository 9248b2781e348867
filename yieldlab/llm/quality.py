"""Quality rules for documents: fixed limits, then outliers among texts of the same language and source.

A text of few words, or one that repeats itself, fails at once. The others are
described by four numbers: how long words are and which shares of their
characters are capitals, punctuation and symbols. Shares become the arc sine of
their root, which spreads small ones evenly. Short texts say little about a
share, so each is mixed with ``PRIOR`` characters of its group's median text.
A text is rejected if its Mahalanobis distance from the dense core of its group
is one that ordinary texts exceed with a chance of 1 - ``ORDINARY``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.outliers import chi_square_bound, outlier_distance, robust_scatter
from yieldlab.llm.statistics import COUNTS, text_statistics
from yieldlab.operators.components import written

GROUPS = ["lang", "source"]
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
PRIOR = 500
ORDINARY = 0.999
#: Differences below this (a share of 1 % against 1.4 %, say) never make an outlier by themselves.
FLOOR = 0.02
_SHARES = ["n_upper", "n_marks", "n_symbols"]


def _vector() -> Column:
    """The transformed numbers of a text, from its counts and its group's median ``usual``."""
    mixed = lambda count, of, i: (F.col(count) + PRIOR * F.col("usual")[i]) / (F.col(of) + PRIOR)
    length = F.log((F.col("word_chars") + PRIOR * F.col("usual")[3]) / (F.col("n_words") + PRIOR))
    return F.array(length, *(F.asin(F.sqrt(mixed(c, "word_chars", i))) for i, c in enumerate(_SHARES)))


def judge_quality(documents: DataFrame) -> DataFrame:
    """``doc_id``, the text counts, ``base_failed``, ``distance`` and ``kept`` of every row.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEATED_PERCENT`` percent of them in repeated five-word windows. Such
    texts have no distance and do not count towards the estimates. Null and
    empty texts fail. A null language or source is a group of its own; repeated
    rows are judged alike, each counting. A text alone in its group is kept.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    texts = written(text_statistics(documents, ["doc_id", *GROUPS]).withColumn("base_failed", failed))
    fine = texts.where("not base_failed")
    usual = fine.groupBy(*(F.col(g).alias(f"usual_{g}") for g in GROUPS)).agg(F.array(
        *(F.percentile(F.round(F.col(c) / F.col("word_chars"), 4), 0.5) for c in _SHARES),
        F.percentile(F.round(F.col("word_chars") / F.col("n_words"), 1), 0.5)).alias("usual"))
    same = [F.col(g).eqNullSafe(F.col(f"usual_{g}")) for g in GROUPS]
    described = written(texts.join(usual, same, "left").select(
        *texts.columns, F.when(~F.col("base_failed"), _vector()).alias("x")))
    scatter = robust_scatter(described.where("x is not null"), GROUPS, 4, FLOOR)
    judged = outlier_distance(described, scatter, GROUPS, 4)
    kept = ~F.col("base_failed") & (F.col("distance") <= chi_square_bound(ORDINARY, 4))
    return judged.select("doc_id", *COUNTS, "base_failed", "distance", F.coalesce(kept, F.lit(False)).alias("kept"))
