"""Questions that only the whole run history answers: alert levels over time, devices behind serials, escapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.functions.classify import alert_level
from yieldlab.functions.names import base_name, folder_of, is_txt
from yieldlab.functions.rounding import percent
from yieldlab.operators.components import connected_components
from yieldlab.operators.ingest import stored_hashes
from yieldlab.operators.sequence import with_previous, with_running_sums
from yieldlab.session import stage


def _moves(runs: DataFrame) -> DataFrame:
    """What each run changes: ``units`` and ``passed`` added to (or taken from) a work order.

    A first run adds its unit. A retest in the same work order can change the
    unit's verdict; one elsewhere also takes the unit out of its old work order.
    """
    slim = runs.select("id", "sn", "test_time", "work_order", F.col("result").cast("int").alias("passed"))
    seen = with_previous(slim, ["sn"], ["test_time", "id"], ["work_order", "passed"])

    def move(work_order: Column, units: Column, passed: Column) -> Column:
        return F.struct(work_order.alias("work_order"), units.alias("units"), passed.alias("passed"))

    before = F.col("previous")
    stayed = before.isNotNull() & before["work_order"].eqNullSafe(F.col("work_order"))
    here = move(F.col("work_order"), F.when(stayed, 0).otherwise(1),
                F.col("passed") - F.when(stayed, before["passed"]).otherwise(0))
    there = F.when(before.isNotNull() & ~stayed, move(before["work_order"], F.lit(-1), -before["passed"]))
    return seen.select("id", "test_time", F.explode(F.array_compact(F.array(here, there))).alias("move")).select(
        "id", "test_time", F.col("move.work_order").alias("work_order"),
        F.col("move.units").alias("units_change"), F.col("move.passed").alias("passed_change"))


def work_order_alert_timeline(runs: DataFrame) -> DataFrame:
    """Every moment at which a run changed the alert level of a work order.

    Runs are replayed in (test_time, id) order. A unit counts in the work order
    of its newest run so far, with that run's verdict, so the last level of a
    work order is the one on its scorecard. Levels are null while a work order
    has no unit. A run can change two work orders: the one it enters and the one
    it leaves.
    """
    totals = with_running_sums(_moves(runs), ["work_order"], ["test_time", "id"],
                               {"units": "units_change", "passed": "passed_change"})
    rate = percent(F.col("passed"), F.col("units"), zero_when_empty=False)
    rate_before = percent(F.col("passed") - F.col("passed_change"), F.col("units") - F.col("units_change"),
                          zero_when_empty=False)
    level = lambda pct: F.when(pct.isNotNull(), alert_level(pct))
    levels = totals.select("work_order", "id", "test_time", level(rate_before).alias("old_level"),
                           level(rate).alias("new_level"), F.col("units").cast("bigint").alias("units"),
                           rate.alias("yield_pct"))
    return levels.where(~F.col("old_level").eqNullSafe(F.col("new_level")))


def resolve_units(runs: DataFrame) -> DataFrame:
    """The device behind every serial: serials that share a MAC address, in chains of any length, are one device.

    WiFi addresses are compared with WiFi ones and Bluetooth with Bluetooth,
    whatever their case; null and empty ones link nothing. ``device_sn`` is the
    device's smallest serial. Each serial is linked to the smallest one with the
    same address only, so an address that very many serials share costs a link
    for each of them, not one for each pair.
    """
    addresses = F.array(*(F.struct(F.lit(kind).alias("kind"), F.upper(column).alias("mac"))
                          for kind, column in (("wifi", "wifi_mac"), ("bt", "bt_mac"))))
    held = runs.select("sn", F.explode(addresses).alias("address")).select("sn", "address.*").where(
        F.col("mac").isNotNull() & (F.col("mac") != "")).distinct()
    shared = held.groupBy("kind", "mac").agg(F.min("sn").alias("a"), F.max("sn").alias("last")).where("a <> last")
    links = held.join(shared, ["kind", "mac"]).select("a", F.col("sn").alias("b"))
    devices = connected_components(links).select(F.col("id").alias("sn"), "component")

    serials = runs.groupBy("sn").agg(F.count(F.lit(1)).alias("runs"), F.max(F.struct("test_time", "id", "result")).alias("newest"))
    named = stage(serials.join(devices, "sn", "left").select(
        "sn", F.coalesce("component", "sn").alias("device_sn"), "runs", "newest"))
    whole = named.groupBy("device_sn").agg(F.count(F.lit(1)).alias("serials"), F.sum("runs").alias("runs"),
                                           F.max("newest")["result"].alias("last_result"))
    return named.select("sn", "device_sn").join(whole, "device_sn").select(
        "sn", "device_sn", "serials", "runs", "last_result")


def retest_escapes(runs: DataFrame) -> DataFrame:
    """Per work order, units that finally passed after a failure in another work order.

    ``passed_here`` counts those whose newest run, a pass, is in the work order;
    ``failed_here`` those that failed in it before passing elsewhere. Blanks
    around work orders do not matter; runs without one are on neither side.
    """
    work_order = F.trim(F.coalesce("work_order", F.lit("")))
    visits = runs.groupBy("sn", work_order.alias("visited")).agg(
        F.max(F.struct("test_time", "id", "result")).alias("newest"), F.bool_or(~F.col("result")).alias("failed"))
    newest = visits.groupBy("sn").agg(F.max(F.struct("newest.test_time", "newest.id", "newest.result", "visited")).alias("end"))
    passed = newest.where((F.col("end.visited") != "") & F.col("end.result")).select("sn", F.col("end.visited").alias("passed_in"))
    escapes = visits.where(F.col("failed") & (F.col("visited") != "")).join(passed, "sn").where("visited <> passed_in")
    # A unit can have failed in several work orders but passed in one.
    units = escapes.groupBy("sn").agg(F.min("passed_in").alias("work_order"))
    sides = units.select("work_order", F.lit(1).alias("passed"), F.lit(0).alias("failed")).unionAll(
        escapes.select("visited", F.lit(0), F.lit(1)))
    return sides.groupBy("work_order").agg(F.sum("passed").alias("passed_here"), F.sum("failed").alias("failed_here"))


def archive_growth_by_folder(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per folder and UTC day, how many .txt files arrived and how many of them are in the run table.

    A file is ingested if its content is stored, whatever path it came from.
    File contents are hashed where they are read; only counts per hash, folder
    and day are shuffled. ``missing_so_far`` adds up all days of the folder.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("modification_time") / 86400).cast("int"))
    arrived = files.where(is_txt(base_name(F.col("path")))).select(
        folder_of(F.col("path")).alias("folder"), day.alias("day"), F.sha2("content", 256).alias("file_hash"))
    counts = arrived.groupBy("file_hash", "folder", "day").agg(F.count(F.lit(1)).alias("files"))
    known = stored_hashes(runs, arrived).withColumn("known", F.lit(True))
    days = counts.join(known, "file_hash", "left").groupBy("folder", "day").agg(
        F.sum("files").alias("arrived"), F.sum(F.when(F.col("known"), F.col("files")).otherwise(0)).alias("ingested"))
    missing = days.withColumn("missing", F.col("arrived") - F.col("ingested"))
    return with_running_sums(missing, ["folder"], ["day"], {"missing_so_far": "missing"})
