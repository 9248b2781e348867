"""Serial-number continuity per folder: range, gaps and every missing serial.

A serial takes part when it holds exactly one group of digits; that group is
its number. Numbers are DECIMAL(38,0) so long serials never overflow. Gaps are
found with ``lead`` inside fixed-size number blocks plus one pass over block
edges, so a folder with millions of serials is spread over many tasks; missing
numbers are listed by expanding gaps in bounded chunks, so one mistyped serial
far off the sequence is still listed in full without one task doing it all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIAL_TOKEN_RE = r"^(\D*?)(\d+)(\D*)$"
NUMBER = "decimal(38,0)"

# Numbers per block when locating gaps, and numbers per chunk when listing them.
GAP_BLOCK = 1 << 20
LIST_CHUNK = 1 << 16


def serial_tokens(catalog: DataFrame) -> DataFrame:
    """Catalogue entries of taking-part serials with prefix, number, width, suffix."""
    sn = F.regexp_replace(F.col("sn"), r"^\s+|\s+$", "")
    fits = sn.rlike(SERIAL_TOKEN_RE)
    digits = F.regexp_extract(sn, SERIAL_TOKEN_RE, 2)
    return catalog.where(fits).select(
        "folder", "sn", "test_time",
        F.regexp_extract(sn, SERIAL_TOKEN_RE, 1).alias("prefix"),
        digits.cast(NUMBER).alias("number"),
        F.length(digits).alias("width"),
        F.regexp_extract(sn, SERIAL_TOKEN_RE, 3).alias("suffix"),
    )


def folder_formats(tokens: DataFrame) -> DataFrame:
    """Per analysed folder (two or more taking-part entries): range and print format."""
    agg = tokens.groupBy("folder").agg(
        F.count(F.lit(1)).alias("_entries"),
        F.min("number").alias("low"), F.max("number").alias("high"),
        F.min_by("sn", F.struct("number", "test_time", "sn")).alias("low_sn"),
        F.min_by("sn", F.struct((-F.col("number")).alias("neg"), "test_time", "sn")).alias("_high_sn"),
        F.count_distinct("number").alias("present"),
        F.min("test_time").alias("first_run"), F.max("test_time").alias("last_run"),
        F.count_distinct("prefix").alias("_np"), F.min("prefix").alias("_p"),
        F.count_distinct("suffix").alias("_ns"), F.min("suffix").alias("_s"),
        F.max("width").alias("width"),
    )
    return agg.where(F.col("_entries") >= 2).select(
        "folder", "low", "high", "low_sn", F.col("_high_sn").alias("high_sn"),
        F.col("present").cast("bigint").alias("present"),
        (F.col("high") - F.col("low") + 1).cast(NUMBER).alias("expected"),
        (F.col("high") - F.col("low") + 1 - F.col("present")).cast(NUMBER).alias("missing"),
        "first_run", "last_run",
        F.when(F.col("_np") == 1, F.col("_p")).otherwise(F.lit("")).alias("prefix"),
        F.when(F.col("_ns") == 1, F.col("_s")).otherwise(F.lit("")).alias("suffix"),
        "width",
    )


def serial_range_summary(catalog: DataFrame) -> DataFrame:
    """Per analysed folder: first and last run, lowest and highest serial, counts."""
    return folder_formats(serial_tokens(catalog)).select(
        "folder", "low", "high", "low_sn", "high_sn", "present", "expected", "missing",
        "first_run", "last_run")


def format_serial(number, prefix, width, suffix):
    """prefix + number zero-padded to at least ``width`` digits + suffix."""
    digits = number.cast("string")
    padded = F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
    return F.concat(prefix, padded, suffix)


def missing_serial_ranges(catalog: DataFrame) -> DataFrame:
    """Maximal runs of absent numbers strictly between each folder's low and high."""
    tokens = serial_tokens(catalog)
    formats = folder_formats(tokens)
    nums = tokens.join(formats.select("folder"), "folder", "left_semi").select(
        "folder", "number").distinct()
    block = F.floor(F.col("number") / F.lit(GAP_BLOCK)).cast(NUMBER)
    nums = nums.withColumn("block", block)
    inside = Window.partitionBy("folder", "block").orderBy("number")
    within = nums.select("folder", F.col("number").alias("a"),
                         F.lead("number").over(inside).alias("b")).where(F.col("b").isNotNull())
    blocks = nums.groupBy("folder", "block").agg(F.min("number").alias("lo"),
                                                  F.max("number").alias("hi"))
    across = blocks.select("folder", F.col("hi").alias("a"),
                           F.lead("lo").over(Window.partitionBy("folder").orderBy("block")).alias("b")
                           ).where(F.col("b").isNotNull())
    gaps = within.unionByName(across).where(F.col("b") - F.col("a") > 1).select(
        "folder", (F.col("a") + 1).cast(NUMBER).alias("range_start"),
        (F.col("b") - 1).cast(NUMBER).alias("range_end"))
    out = gaps.join(formats.select("folder", "prefix", "width", "suffix"), "folder")
    fa = format_serial(F.col("range_start"), F.col("prefix"), F.col("width"), F.col("suffix"))
    fb = format_serial(F.col("range_end"), F.col("prefix"), F.col("width"), F.col("suffix"))
    return out.select(
        "folder", "range_start", "range_end",
        (F.col("range_end") - F.col("range_start") + 1).cast(NUMBER).alias("count"),
        F.when(F.col("range_start") == F.col("range_end"), fa)
        .otherwise(F.concat(fa, F.lit(" ~ "), fb)).alias("label"),
        "prefix", "width", "suffix",
    )


def missing_serials(catalog: DataFrame) -> DataFrame:
    """Every absent number between each folder's low and high, printed as a serial.

    Gaps are cut into chunks of at most ``LIST_CHUNK`` numbers and the chunks
    are spread over tasks before being expanded.
    """
    ranges = missing_serial_ranges(catalog)
    size = (F.col("range_end") - F.col("range_start")).cast("bigint")
    chunks = ranges.select(
        "folder", "range_start", "range_end", "prefix", "width", "suffix",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(size / LIST_CHUNK).cast("bigint")))
        .alias("chunk"))
    spread = chunks.repartition("folder", "range_start", "chunk")
    first = F.col("chunk") * LIST_CHUNK
    last = F.least(first + (LIST_CHUNK - 1), size)
    offsets = spread.select("*", F.explode(F.sequence(first, last)).alias("off"))
    number = (F.col("range_start") + F.col("off")).cast(NUMBER)
    return offsets.select(
        "folder", number.alias("number"),
        format_serial(number, F.col("prefix"), F.col("width"), F.col("suffix")).alias("serial"))
