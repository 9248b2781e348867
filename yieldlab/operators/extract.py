"""Log extraction: one wide run record per ingestible log file.

The whole job is a projection over the archive. Each file's text is cut into
its 2.4G, 5G and Bluetooth sections and every figure is computed from those
line arrays with Spark's higher-order functions, inside the task that read the
file. No line is ever shuffled, so the job scales with the number of files and
keeps executor memory bounded by the largest single log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.functions.names import INGEST_NAME_RE, base_name, is_txt, lineage, name_timestamp
from yieldlab.functions.rounding import python_round2
from yieldlab.functions.text import (
    ATTEMPT_RE,
    BT_LATENCY_RE,
    BT_LOSS_RE,
    BT_RESULT_MARKERS,
    INTERVAL_RE,
    RESULT_LINE_RE,
    RSSI_RE,
    THROUGHPUT_RE,
    WARMUP_SECONDS,
    contains_any,
    SECTION_24G,
    SECTION_5G,
    SECTION_BT,
    labelled_lines,
    lines_of,
    section_codes,
    section_labels,
    split_lines,
)
from yieldlab.schema import MEASUREMENT_COLUMNS, RUN_COLUMNS

def _extract(line: Column, pattern: str, group: int) -> Column:
    """Capture group of the first match, or null when the line does not match.

    Only for patterns whose group cannot match the empty string.
    """
    return F.nullif(F.regexp_extract(line, pattern, group), F.lit(""))


def _last(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.element_at(arr, -1))


def _first(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.element_at(arr, 1))


def _exact_mean(texts: Column) -> Column:
    """Mean of numbers given as text: a compensated (Neumaier) sum of their double
    values, which equals the correctly rounded sum, divided by the count.
    Null for an empty array."""
    def step(acc, x):
        v = x.cast("double")
        t = acc["s"] + v
        comp = F.when(F.abs(acc["s"]) >= F.abs(v), (acc["s"] - t) + v).otherwise((v - t) + acc["s"])
        return F.struct(t.alias("s"), (acc["c"] + comp).alias("c"))

    zero = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("c"))
    total = F.aggregate(texts, zero, step, lambda acc: acc["s"] + acc["c"])
    return F.when(F.size(texts) > 0, total / F.size(texts))


def _population_std(values: Column, mean: Column) -> Column:
    sq = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.sqrt(sq / F.size(values))


def band_lines_raw(lines: Column) -> Column:
    """First pass over one band's lines: candidate throughput lines and event lines.

    Cheap ``contains`` tests pick the lines; each picked line is matched once
    per pattern. Throughput candidates keep their value and interval text.
    """
    cand = F.filter(lines, lambda l: l.contains("[SUM]") & l.contains("Mbits/sec"))
    tp = F.transform(cand, lambda l: F.struct(
        F.regexp_extract(l, THROUGHPUT_RE, 1).alias("v"),
        F.regexp_extract(l, INTERVAL_RE, 1).alias("iv")))
    # RSSI and attempt lines hold these words as written; a verdict line, in any
    # case, always holds a colon before its lower-cased "rssi".
    marks = F.filter(lines, lambda l: l.contains("RSSI") | l.contains("Attempt")
                     | (l.contains(":") & F.lower(l).contains("rssi")))
    events = F.transform(marks, lambda l: F.struct(
        _extract(l, RSSI_RE, 1).cast("double").alias("rssi"),
        _extract(l, RESULT_LINE_RE, 1).alias("verdict"),
        _extract(l, RESULT_LINE_RE, 3).cast("double").alias("after"),
        _extract(l, ATTEMPT_RE, 1).alias("attempt")))
    return F.struct(tp.alias("tp"), events.alias("events"))


def band_lines_parsed(raw: Column) -> Column:
    """Second pass: throughput lines (value found) with their numeric interval start."""
    sums = F.filter(raw["tp"], lambda t: t["v"] != "")
    parsed = F.transform(sums, lambda t: F.struct(
        t["v"].alias("v"), t["iv"].alias("iv"), t["iv"].try_cast("double").alias("ivn")))
    return F.struct(parsed.alias("sums"), raw["events"].alias("events"))


def band_figures(parsed: Column) -> Column:
    """Throughput, RSSI, attempt and verdict figures of one band.

    - samples: ``[SUM] ... Mbits/sec`` lines whose interval starts at or after the
      warm-up; an interval start that is not a number marks the file unreadable.
    - RSSI before: first ``RSSI: -n dBm``; after: the last later reading or a
      verdict line's ``RSSI after test`` (which wins on its own line).
    - attempts: the last ``Attempt k/n``, default 1; verdict: the last result line.
    """
    sums = parsed["sums"]
    kept = F.filter(sums, lambda p: (p["iv"] != "") & (p["ivn"] >= F.lit(float(WARMUP_SECONDS))))
    return F.struct(
        F.transform(kept, lambda p: p["v"]).alias("samples"),
        F.size(sums).alias("tp_lines"),
        F.exists(sums, lambda p: (p["iv"] != "") & p["ivn"].isNull()).alias("bad_interval"),
        parsed["events"].alias("events"),
    )


def _band_stats(fig: Column) -> Column:
    """Sample count, mean, min, max and population deviation of a band (doubles)."""
    texts = fig["samples"]
    values = F.transform(texts, lambda t: t.cast("double"))
    return F.struct(F.size(texts).alias("n"), _exact_mean(texts).alias("mean"),
                    F.array_min(values).alias("min"), F.array_max(values).alias("max"),
                    values.alias("values"))


def _band_columns(fig: Column, st: Column, suffix: str) -> list[Column]:
    n = st["n"]
    has = n > 0
    mean = st["mean"]
    events = fig["events"]
    with_rssi = F.filter(F.transform(events, lambda e, i: F.struct(i.alias("i"), e["rssi"].alias("r"))),
                         lambda x: x["r"].isNotNull())
    first_rssi = _first(with_rssi)
    before = first_rssi["r"]
    first_idx = F.coalesce(first_rssi["i"], F.lit(-1))
    after_candidates = F.filter(
        F.transform(events, lambda e, i: F.coalesce(e["after"], F.when(i > first_idx, e["rssi"]))),
        lambda x: x.isNotNull())
    after = _last(after_candidates)
    verdicts = F.filter(events, lambda e: e["verdict"].isNotNull())
    attempts = F.filter(events, lambda e: e["attempt"].isNotNull())
    return [
        F.when(has, python_round2(mean)).alias(f"avg_{suffix}"),
        F.when(has, python_round2(st["min"])).alias(f"min_{suffix}"),
        F.when(has, python_round2(st["max"])).alias(f"max_{suffix}"),
        F.when(has, python_round2(_population_std(st["values"], mean))).alias(f"std_{suffix}"),
        n.cast("int").alias(f"samples_{suffix}"),
        before.alias(f"rssi_before_{suffix}"),
        after.alias(f"rssi_after_{suffix}"),
        (after - before).alias(f"rssi_delta_{suffix}"),
        F.coalesce(_last(attempts)["attempt"].try_cast("int"), F.lit(1)).alias(f"attempt_count_{suffix}"),
        (F.upper(_last(verdicts)["verdict"]) == "PASSED").alias(f"band_result_{suffix}"),
    ]


def bluetooth_figures(lines: Column) -> Column:
    """Ping latencies (as text), last loss figure and verdict lines of the Bluetooth part."""
    lat = F.transform(F.filter(lines, lambda l: l.rlike(BT_LATENCY_RE)),
                      lambda l: F.regexp_extract(l, BT_LATENCY_RE, 1))
    loss = _last(F.transform(F.filter(lines, lambda l: l.rlike(BT_LOSS_RE)),
                             lambda l: F.regexp_extract(l, BT_LOSS_RE, 3).cast("double")))
    verdict_lines = F.filter(lines, lambda l: contains_any(l, BT_RESULT_MARKERS))
    return F.struct(lat.alias("lat"), loss.alias("loss"),
                    F.size(verdict_lines).alias("n_verdicts"),
                    _last(verdict_lines).alias("verdict_line"))


def _bt_stats(fig: Column) -> Column:
    values = F.transform(fig["lat"], lambda t: t.cast("double"))
    return F.struct(F.size(values).alias("n"), _exact_mean(fig["lat"]).alias("mean"),
                    F.array_min(values).alias("min"), F.array_max(values).alias("max"))


def _bt_columns(fig: Column, st: Column) -> list[Column]:
    """Latency mean/min/max, loss and verdict; all null when no reply was timed."""
    has = st["n"] > 0
    verdict = F.when(fig["n_verdicts"] > 0, F.upper(fig["verdict_line"]).contains("PASS"))
    return [
        F.when(has, python_round2(st["mean"])).alias("bt_avg_latency"),
        F.when(has, python_round2(st["min"])).alias("bt_min_latency"),
        F.when(has, python_round2(st["max"])).alias("bt_max_latency"),
        F.when(has, F.coalesce(fig["loss"], F.lit(0.0))).alias("bt_loss_rate"),
        F.when(has, verdict).alias("bt_result"),
        (has & (fig["n_verdicts"] == 0)).cast("int").alias("warn_missing_bt_result"),
    ]


def _once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    Spark's optimizer inlines a projected struct into every later reference of
    its fields; wrapping it in a one-element explode makes the struct a
    generator output, computed once and then read by all later expressions.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def identify(files: DataFrame) -> DataFrame:
    """Adds file_name, name fields, lineage and the reject reason from the path alone.

    reason: 'extension' (not .txt in any case), 'name' (does not fit the ingest
    grammar) or 'date' (impossible date or time); null when the name is good.
    """
    name = base_name(F.col("path"))
    fits = name.rlike(INGEST_NAME_RE)

    def g(i: int) -> Column:
        return F.regexp_extract(name, INGEST_NAME_RE, i)

    ts = name_timestamp(g(1), g(2))
    product, work_order = lineage(F.col("path"))
    reason = (F.when(~is_txt(name), "extension").when(~fits, "name")
              .when(ts.isNull(), "date"))
    return files.select(
        "*",
        name.alias("file_name"),
        reason.alias("_reason"),
        ts.alias("test_time"),
        g(3).alias("sn"),
        F.upper(g(4)).alias("wifi_mac"),
        F.upper(g(5)).alias("bt_mac"),
        (F.upper(g(6)) == "PASS").alias("result"),
        product.alias("product_model"),
        work_order.alias("work_order"),
    )


def _sections(files: DataFrame) -> DataFrame:
    """Identity, cleaned text and hash per file, with per-line section labels (``_zip``)."""
    ided = identify(files)
    good_name = F.col("_reason").isNull()
    hashed = ided.withColumn("file_hash", F.when(good_name, F.sha2(F.col("content"), 256)))
    decoded = _once(hashed, F.when(good_name, F.make_valid_utf8(F.col("content").cast("string"))),
                    "_dec").drop("content")
    dec = F.col("_dec")
    lf = _once(decoded, F.when(dec.contains("\r"), F.regexp_replace(dec, "\r\n?", "\n"))
               .otherwise(dec), "_lf").drop("_dec")
    text = F.col("_lf")
    has_nul = text.contains("\u0000")
    stripped = F.replace(text, F.lit("\u0000"), F.lit(""))
    parsed = lf.select(
        "*",
        F.when(has_nul, stripped).otherwise(text).alias("raw_log"),
        F.when(has_nul, F.length(text) - F.length(stripped)).otherwise(
            F.when(text.isNotNull(), F.lit(0))).cast("int").alias("sanitized_nul_bytes"),
    ).drop("_lf")
    return _labelled(parsed)


def _labelled(texts: DataFrame) -> DataFrame:
    """Adds the lines of ``raw_log`` and their section labels (``_lines``, ``_lab``, ``_zip``)."""
    with_lines = _once(texts, split_lines(F.col("raw_log")), "_lines")
    with_codes = _once(with_lines, section_codes(F.col("_lines")), "_codes")
    lead, labels = section_labels(F.col("_codes"))
    labelled = _once(with_codes, F.struct(lead.alias("lead"), labels.alias("labels")), "_lab")
    return _once(labelled.drop("_codes"),
                 labelled_lines(F.col("_lines"), F.col("_lab.lead"), F.col("_lab.labels")),
                 "_zip")


def sectionize_logs(files: DataFrame) -> DataFrame:
    """Every line of every log with a good name: (path, pos, section, line).

    ``pos`` counts lines from 1; ``section`` is 2.4G, 5G, Bluetooth, or null
    before the first marker line.
    """
    secs = _sections(files)
    names = F.create_map(F.lit("1"), F.lit("2.4G"), F.lit("2"), F.lit("5G"), F.lit("3"),
                         F.lit("Bluetooth"))
    lead = F.col("_lab.lead")
    head = secs.select("path", F.posexplode(F.slice("_lines", 1, lead)).alias("i", "line")).select(
        "path", (F.col("i") + 1).alias("pos"), F.lit(None).cast("string").alias("section"), "line")
    body = secs.select("path", lead.alias("lead"), F.posexplode("_zip").alias("i", "z")).select(
        "path", (F.col("lead") + F.col("i") + 1).alias("pos"), names[F.col("z.s")].alias("section"),
        F.col("z.l").alias("line"))
    return head.unionByName(body)


def parse_logs(files: DataFrame) -> DataFrame:
    """Every archive row with its identity, figures, flags and reject reason.

    Output keeps ``path`` and adds the run columns plus ``reason`` (null for a
    good file; 'extension', 'name', 'date' or 'interval'), the five warning flags
    and ``sanitized_nul_bytes``. Content is only parsed for names that fit.
    """
    with_figs = _figures(_sections(files))
    reason = F.coalesce(F.col("_reason"), F.when(_bad_interval(), "interval"))
    verdicts24 = F.filter(F.col("_f24.events"), lambda e: e["verdict"].isNotNull())
    verdicts5 = F.filter(F.col("_f5.events"), lambda e: e["verdict"].isNotNull())
    return with_figs.select(
        "path", "file_name", reason.alias("reason"),
        "product_model", "work_order", "sn", "wifi_mac", "bt_mac", "test_time", "result",
        *_measurements(),
        "raw_log", "file_hash", F.col("file_name").alias("source_file"),
        "sanitized_nul_bytes",
        (F.col("_f24.tp_lines") == 0).cast("int").alias("warn_missing_tp_24g"),
        (F.col("_f5.tp_lines") == 0).cast("int").alias("warn_missing_tp_5g"),
        (F.size(verdicts24) == 0).cast("int").alias("warn_missing_result_24g"),
        (F.size(verdicts5) == 0).cast("int").alias("warn_missing_result_5g"),
    )


def reparse_runs(runs: DataFrame) -> DataFrame:
    """Stored runs with their measurements computed anew from ``raw_log``, and ``problem``.

    All other columns stay. Rows whose log cannot be read keep their stored
    measurements too: ``problem`` is then 'text' (no stored log) or 'interval'
    (a throughput line without a readable start).
    """
    problem = F.when(F.col("raw_log").isNull(), "text").when(_bad_interval(), "interval")
    read = _figures(_labelled(runs)).select(*RUN_COLUMNS, problem.alias("problem"), F.struct(*_measurements()).alias("_new"))
    return read.select(*(
        F.when(F.col("problem").isNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in MEASUREMENT_COLUMNS else c
        for c in RUN_COLUMNS), "problem")


def _measurements() -> list[Column]:
    """The measurement columns and the Bluetooth warning flag, from the figures of a log."""
    return [*_band_columns(F.col("_f24"), F.col("_stats.s24"), "24g"),
            *_band_columns(F.col("_f5"), F.col("_stats.s5"), "5g"),
            *_bt_columns(F.col("_figs.bt"), F.col("_stats.sbt"))]


def _bad_interval() -> Column:
    return F.coalesce(F.col("_f24.bad_interval") | F.col("_f5.bad_interval"), F.lit(False))


def _figures(labelled: DataFrame) -> DataFrame:
    """Adds what each band and the Bluetooth part printed, and the statistics of it."""
    zipped = labelled.drop("_lines", "_lab")
    sectioned = _once(zipped, F.struct(
        lines_of(F.col("_zip"), SECTION_24G).alias("b24"),
        lines_of(F.col("_zip"), SECTION_5G).alias("b5"),
        lines_of(F.col("_zip"), SECTION_BT).alias("bt")), "_sec").drop("_zip")
    raw = _once(sectioned, F.struct(
        band_lines_raw(F.col("_sec.b24")).alias("f24"),
        band_lines_raw(F.col("_sec.b5")).alias("f5"),
        bluetooth_figures(F.col("_sec.bt")).alias("bt")), "_raw").drop("_sec")
    parsed_bands = _once(raw, F.struct(
        band_lines_parsed(F.col("_raw.f24")).alias("f24"),
        band_lines_parsed(F.col("_raw.f5")).alias("f5")), "_pb")
    figs = _once(parsed_bands, F.struct(
        band_figures(F.col("_pb.f24")).alias("f24"),
        band_figures(F.col("_pb.f5")).alias("f5"),
        F.col("_raw.bt").alias("bt")), "_figs").drop("_raw", "_pb")
    return _once(figs, F.struct(
        _band_stats(F.col("_figs.f24")).alias("s24"),
        _band_stats(F.col("_figs.f5")).alias("s5"),
        _bt_stats(F.col("_figs.bt")).alias("sbt")), "_stats").select(
        "*", F.col("_figs.f24").alias("_f24"), F.col("_figs.f5").alias("_f5"))


RECORD_COLUMNS = [
    "product_model", "work_order", "sn", "wifi_mac", "bt_mac", "test_time", "result",
    "avg_24g", "min_24g", "max_24g", "std_24g", "samples_24g", "rssi_before_24g",
    "rssi_after_24g", "rssi_delta_24g", "attempt_count_24g", "band_result_24g",
    "avg_5g", "min_5g", "max_5g", "std_5g", "samples_5g", "rssi_before_5g",
    "rssi_after_5g", "rssi_delta_5g", "attempt_count_5g", "band_result_5g",
    "bt_avg_latency", "bt_min_latency", "bt_max_latency", "bt_loss_rate", "bt_result",
    "raw_log", "file_hash", "source_file",
]

FLAG_COLUMNS = ["warn_missing_tp_24g", "warn_missing_tp_5g", "warn_missing_result_24g",
                "warn_missing_result_5g", "warn_missing_bt_result"]


def unpivot_bands(parsed: DataFrame, fields: list[str]) -> DataFrame:
    """Per kept file and band ('2.4G', '5G'): the given band columns without suffix."""
    kept = parsed.where(F.col("reason").isNull())
    bands = F.array(*[F.struct(F.lit(label).alias("band"),
                               *[F.col(f"{f}_{suffix}").alias(f) for f in fields])
                      for label, suffix in (("2.4G", "24g"), ("5G", "5g"))])
    return kept.select("path", F.explode(bands).alias("b")).select("path", "b.*")


def extract_run_records(parsed: DataFrame) -> DataFrame:
    """Kept files only: the run record columns plus path and removed NUL count."""
    return parsed.where(F.col("reason").isNull()).select(*RECORD_COLUMNS, "path",
                                                         "sanitized_nul_bytes")


def log_rejects(parsed: DataFrame) -> DataFrame:
    """Files the ingest refuses, with the first reason that applies."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "file_name", "reason")


def log_quality_flags(parsed: DataFrame) -> DataFrame:
    """Per kept file: the five parse-warning flags and the removed NUL count."""
    return parsed.where(F.col("reason").isNull()).select("path", *FLAG_COLUMNS,
                                                         "sanitized_nul_bytes")
