"""Log text: cleaning, line splitting and the patterns of a station log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of a station log, applied line by line.
THROUGHPUT_RE = r"\[SUM\].*?(\d+(?:\.\d+)?)\s+Mbits/sec"
INTERVAL_RE = r"\[\s*SUM\]\s+([\d.]+)-([\d.]+)\s+sec"
RSSI_RE = r"RSSI[:\s]+(-\d+)\s*dBm"
RESULT_LINE_RE = (r"(?iu)Result:\s+(PASSED|FAILED).*?(\d+(?:\.\d+)?)\s*MBits/sec"
                  r".*?RSSI after test:\s*(-\d+)\s*dBm")
BT_LATENCY_RE = r"time\s+(\d+(?:\.\d+)?)ms"
BT_LOSS_RE = r"(\d+)\s+sent,\s+(\d+)\s+received,\s+(\d+)%\s+loss"
ATTEMPT_RE = r"Attempt\s+(\d+)/(\d+)"

# Section markers. A line opens the first section whose markers it contains.
MARKERS_24G = ["Starting 2.4G Band Test", "Testing 2.4G"]
MARKERS_5G = ["Starting 5G Band Test", "Testing 5G", "Test Summary for 5G"]
MARKERS_BT_ANY_CASE = ["bt_ping", "l2ping"]
MARKERS_BT_EXACT = ["Bluetooth"]
BT_RESULT_MARKERS = ["BT Test Result", "Bluetooth Test Result"]

# Warm-up seconds of each iperf run that are left out of the throughput figures.
WARMUP_SECONDS = 15

# Characters other than LF that end a line, besides CR which cleaning turns into LF.
EXTRA_LINE_BREAKS = "[\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"

SECTION_24G, SECTION_5G, SECTION_BT = 1, 2, 3


def decode_and_clean(content: Column) -> tuple[Column, Column]:
    """(text, removed NUL count) from raw bytes.

    Bytes are decoded as UTF-8 with U+FFFD for invalid sequences, CRLF and lone
    CR become LF, and NUL characters are removed and counted.
    """
    decoded = F.make_valid_utf8(content.cast("string"))
    lf = F.regexp_replace(decoded, "\r\n?", "\n")
    without_nul = F.replace(lf, F.lit("\u0000"), F.lit(""))
    return without_nul, (F.length(lf) - F.length(without_nul)).cast("int")


def contains_any(line: Column, needles: list[str]) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | line.contains(n)
    return cond


# Every spelling of the any-case Bluetooth markers holds one of these byte pairs,
# so lines without them skip the lower-casing.
_BT_ANY_CASE_HINTS = ["_p", "_P", "2p", "2P"]


def section_of(line: Column) -> Column:
    """Section a marker line opens: 1 = 2.4G, 2 = 5G, 3 = Bluetooth, 0 = none."""
    any_case_bt = contains_any(line, _BT_ANY_CASE_HINTS) & contains_any(F.lower(line),
                                                                       MARKERS_BT_ANY_CASE)
    return (F.when(contains_any(line, MARKERS_24G), SECTION_24G)
            .when(contains_any(line, MARKERS_5G), SECTION_5G)
            .when(contains_any(line, MARKERS_BT_EXACT) | any_case_bt, SECTION_BT)
            .otherwise(0))


# The same line breaks one by one, for cheap byte searches before the regex.
_EXTRA_BREAK_CHARS = ["\u000b", "\u000c", "\u001c", "\u001d", "\u001e", "\u0085", "\u2028",
                      "\u2029"]


def split_lines(text: Column) -> Column:
    """Lines of cleaned log text, split on LF and the other Unicode line breaks.

    The rare extra breaks are found with byte searches first, so most logs skip
    the regex replacement.
    """
    normalised = F.when(contains_any(text, _EXTRA_BREAK_CHARS),
                        F.regexp_replace(text, EXTRA_LINE_BREAKS, "\n")).otherwise(text)
    return F.split(normalised, "\n")


def section_codes(lines: Column) -> Column:
    """One digit per line: the section the line opens (1, 2, 3) or 0, as a string.

    Every marker holds "Test", "Bluetooth" or a byte pair of the any-case
    Bluetooth markers, so other lines are labelled 0 after those few searches.
    """
    def code(line: Column) -> Column:
        maybe = contains_any(line, ["Test", "Bluetooth", *_BT_ANY_CASE_HINTS])
        return F.when(maybe, section_of(line).cast("string")).otherwise(F.lit("0"))

    return F.array_join(F.transform(lines, code), "")


def section_labels(codes: Column) -> tuple[Column, Column]:
    """(leading unlabelled line count, per-line section digits after them).

    Each marker line's digit is carried forward over the following unmarked
    lines: the code string splits into runs ``[1-3]0*`` whose first digit
    labels the whole run. Lines before the first marker belong to no section.
    """
    lead = F.length(F.regexp_extract(codes, "^0*", 0))
    runs = F.regexp_extract_all(codes, F.lit("[1-3]0*"), 0)
    labels = F.flatten(F.transform(runs, lambda r: F.array_repeat(F.left(r, F.lit(1)), F.length(r))))
    return lead, labels


def labelled_lines(lines: Column, lead: Column, labels: Column) -> Column:
    """Array of (section digit, line) for every line after the first marker."""
    body = F.slice(lines, lead + 1, F.greatest(F.size(lines) - lead, F.lit(0)))
    return F.zip_with(labels, body, lambda s, l: F.struct(s.alias("s"), l.alias("l")))


def lines_of(labelled: Column, section: int) -> Column:
    """Lines of one section, in document order."""
    return F.transform(F.filter(labelled, lambda x: x["s"] == F.lit(str(section))),
                       lambda x: x["l"])
