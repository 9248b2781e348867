"""Table maintenance: deletes, retention, lineage backfill and exports.

Parquet tables are immutable, so each change is a function from the old table
to the new one; the jobs write the result to a fresh folder and never
overwrite the folder they read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.functions.names import GENERIC_FOLDERS
from yieldlab.schema import RUN_COLUMNS

DELETE_RECORD = "delete_record"
DELETE_WORK_ORDER = "delete_work_order"
EXPORT_LOG = "export_log"
NA = "N/A"


def _action() -> Column:
    return F.lower(F.trim(F.col("action")))


def _work_order_key() -> Column:
    """Work order as delete requests address it: null and empty become 'N/A'."""
    wo = F.col("work_order")
    return F.when(wo.isNull() | (wo == ""), F.lit(NA)).otherwise(wo)


def delete_requests(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", _action().alias("action"), "record_id", "work_order").where(
        F.col("action").isin(DELETE_RECORD, DELETE_WORK_ORDER))


def delete_report(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Per delete request: how many rows of the original table it matches.

    Record requests are matched with a semi join (broadcast by adaptive execution
    when the request list is small); work-order counts are aggregated first, so
    the join sees one row per work order however large the table is.
    """
    reqs = delete_requests(requests)
    rec_reqs = reqs.where(F.col("action") == DELETE_RECORD)
    hits = runs.select(F.col("id").alias("record_id")).join(
        rec_reqs.select("record_id").distinct(), "record_id", "left_semi")
    by_id = hits.groupBy("record_id").agg(F.count(F.lit(1)).alias("_n"))
    by_wo = runs.groupBy(_work_order_key().alias("work_order")).agg(F.count(F.lit(1)).alias("_n"))
    rec = rec_reqs.join(by_id, "record_id", "left")
    wo = reqs.where(F.col("action") == DELETE_WORK_ORDER).join(by_wo, "work_order", "left")
    cols = ["request_id", "action", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("deleted")]
    return rec.select(*cols).unionByName(wo.select(*cols))


def apply_deletes(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """The run table without every row a delete request matches; repeats change nothing."""
    reqs = delete_requests(requests)
    ids = reqs.where(F.col("action") == DELETE_RECORD).select("record_id").where(
        F.col("record_id").isNotNull()).distinct()
    wos = reqs.where(F.col("action") == DELETE_WORK_ORDER).select("work_order").where(
        F.col("work_order").isNotNull()).distinct()
    kept = runs.join(ids, runs["id"] == ids["record_id"], "left_anti")
    kept = kept.withColumn("_wo_key", _work_order_key())
    kept = kept.join(wos, kept["_wo_key"] == wos["work_order"], "left_anti").drop("_wo_key")
    return kept.select(*RUN_COLUMNS)


def mark_deletions(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """``runs`` with ``marked``: whether any delete request names the row's id or its work order."""
    reqs = delete_requests(requests)
    named = lambda action, column, alias: reqs.where((F.col("action") == action) & F.col(column).isNotNull()).select(
        F.col(column).alias(alias)).distinct()
    keyed = runs.withColumn("_key", _work_order_key())
    hit = keyed.join(named(DELETE_RECORD, "record_id", "_id"), F.col("id") == F.col("_id"), "left").join(
        named(DELETE_WORK_ORDER, "work_order", "_order"), F.col("_key") == F.col("_order"), "left")
    return hit.select(*runs.columns, (F.col("_id").isNotNull() | F.col("_order").isNotNull()).alias("marked"))


def split_on(runs: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """(matching rows, other rows); rows where the predicate is null are kept as others."""
    p = F.coalesce(predicate, F.lit(False))
    return runs.where(p), runs.where(~p)


def delete_preview(removed: DataFrame, work_order: str) -> DataFrame:
    """Count and time span of the rows a work-order delete removes."""
    return removed.agg(F.count(F.lit(1)).alias("deleted"), F.min("test_time").alias("first_test"),
                       F.max("test_time").alias("last_test")).select(
        F.lit(work_order).alias("work_order"), "deleted", "first_test", "last_test")


def purge_before(runs: DataFrame, cutoff: str) -> DataFrame:
    """Retention: rows with test_time >= cutoff (pushed down to the scan)."""
    return runs.where(F.col("test_time") >= F.lit(cutoff).cast("timestamp_ntz"))


def keep_list(runs: DataFrame, keep: int = 5) -> DataFrame:
    """The ``keep`` greatest distinct non-null work orders by string order."""
    return (runs.select("work_order").where(F.col("work_order").isNotNull()).distinct()
            .orderBy(F.desc("work_order")).limit(keep))


def purge_keep_recent(runs: DataFrame, cutoff: str, keep: int = 5) -> DataFrame:
    """Rows at or after cutoff, of a kept work order, or with no work order.

    The keep list has at most ``keep`` rows, so it is broadcast.
    """
    kl = F.broadcast(keep_list(runs, keep).withColumn("_keep", F.lit(True)))
    joined = runs.join(kl, "work_order", "left")
    cond = ((F.col("test_time") >= F.lit(cutoff).cast("timestamp_ntz"))
            | F.col("_keep").isNotNull() | F.col("work_order").isNull())
    return joined.where(cond).select(*RUN_COLUMNS)


def _generic_with_work_order() -> Column:
    wo = F.col("work_order")
    return (F.lower(F.col("product_model")).isin(GENERIC_FOLDERS) & wo.isNotNull() & (wo != ""))


def backfill_metadata(runs: DataFrame) -> DataFrame:
    """Generic product folder with a work order: product takes the work order, which is cleared."""
    fix = F.coalesce(_generic_with_work_order(), F.lit(False))
    return runs.withColumns({
        "product_model": F.when(fix, F.col("work_order")).otherwise(F.col("product_model")),
        "work_order": F.when(fix, F.lit(None).cast("string")).otherwise(F.col("work_order")),
    }).select(*RUN_COLUMNS)


def backfill_count(runs: DataFrame) -> DataFrame:
    """Dry run of :func:`backfill_metadata`: the number of rows it would change."""
    return runs.agg(F.count_if(F.coalesce(_generic_with_work_order(), F.lit(False)))
                    .cast("bigint").alias("rows_to_fix"))


def export_raw_logs(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """(id, file_name, content) for every distinct record id an export request names."""
    ids = requests.where(_action() == EXPORT_LOG).select(F.col("record_id").alias("id")).where(
        F.col("id").isNotNull()).distinct()
    hit = runs.join(ids, "id", "left_semi")
    base = F.regexp_extract(F.col("source_file"), r"([^/\\]*)$", 1)
    name = F.when(F.col("source_file").isNotNull() & ~base.isin("", ".", ".."), base).otherwise(
        F.concat(F.lit("log_"), F.col("id").cast("string"), F.lit(".txt")))
    return hit.select("id", name.alias("file_name"), F.col("raw_log").alias("content"))


def export_run_report(units: DataFrame) -> DataFrame:
    """The run list CSV rows: each serial's latest run."""
    return units.select(
        F.col("product_model").alias("Product"),
        F.date_format("test_time", "yyyy-MM-dd").alias("Date"),
        F.date_format("test_time", "HH:mm:ss").alias("Time"),
        F.col("sn").alias("SN"), F.col("wifi_mac").alias("MAC"),
        F.when(F.col("result"), "PASS").otherwise("FAIL").alias("Result"),
        F.col("source_file").alias("Filename"),
    )


def snapshot_checks(source: DataFrame, copy: DataFrame, top: int = 10) -> DataFrame:
    """Row count and the ``top`` largest work orders of the source, on both sides."""
    src_total = source.select(F.count(F.lit(1))).scalar()
    cpy_total = copy.select(F.count(F.lit(1))).scalar()
    spark = source.sparkSession
    total = spark.range(1).select(F.lit("row_count").alias("check"),
                                  src_total.alias("source_rows"), cpy_total.alias("copy_rows"))
    src = source.groupBy("work_order").agg(F.count(F.lit(1)).alias("source_rows"))
    top_src = src.orderBy(F.desc("source_rows"), F.asc_nulls_first("work_order")).limit(top)
    cpy = copy.groupBy("work_order").agg(F.count(F.lit(1)).alias("copy_rows"))
    joined = top_src.join(cpy, top_src["work_order"].eqNullSafe(cpy["work_order"]), "left").select(
        F.concat(F.lit("work_order:"), F.coalesce(top_src["work_order"], F.lit("null"))).alias("check"),
        "source_rows", F.coalesce("copy_rows", F.lit(0)).alias("copy_rows"))
    both = total.unionByName(joined)
    return both.select("check", F.col("source_rows").cast("bigint").alias("source_rows"),
                       F.col("copy_rows").cast("bigint").alias("copy_rows"),
                       (F.col("source_rows") == F.col("copy_rows")).alias("matches"))


def table_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Every cell of ``columns`` that differs between two versions of a table: ``key``, column, old and new as text.

    Rows are matched by ``key``; those in one version only are left out. The
    join carries only the compared columns.
    """
    before = old.select(key, F.struct(*columns).alias("before"))
    after = new.select(key, F.struct(*columns).alias("after"))
    cells = F.array_compact(F.array(*(
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.struct(
            F.lit(c).alias("column"), F.col(f"before.{c}").cast("string").alias("old"),
            F.col(f"after.{c}").cast("string").alias("new"))) for c in columns)))
    return before.join(after, key).select(key, F.explode(cells).alias("cell")).select(key, "cell.*")
