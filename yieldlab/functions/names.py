"""File-name and folder grammars of the log archive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ingest grammar: YYYYMMDD_HHMMSS_<sn>_<hex>_<hex>_<PASS|FAIL>.txt in any case,
# anchored at the start only; the serial is word characters and may hold underscores.
INGEST_NAME_RE = r"(?iU)^(\d{8})_(\d{6})_(\w+)_([0-9A-Fa-f]+)_([0-9A-Fa-f]+)_(PASS|FAIL)\.txt"

# Catalogue grammars: fields hold no underscore; two-MAC form first, then one-MAC form.
CATALOG_TWO_MAC_RE = r"^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$"
CATALOG_ONE_MAC_RE = r"^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$"

# Parent folder names that are work orders, such as 5101-260108007.
WORK_ORDER_FOLDER_RE = r"^\d{3,6}-\d{5,}$"

# Folder names operators save logs under that say nothing about the product.
GENERIC_FOLDERS = ["downloads", "desktop", "documents", "logs", "tmp", "temp"]


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder_of(path: Column) -> Column:
    """Path up to (not including) the last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_txt(name: Column) -> Column:
    """The name ends in .txt in any case."""
    return F.lower(name).endswith(".txt")


def name_timestamp(date_digits: Column, time_digits: Column) -> Column:
    """Timestamp from YYYYMMDD and HHMMSS digits, in no zone; null for impossible dates and times."""
    def part(digits: Column, start: int, length: int) -> Column:
        return F.substring(digits, start, length).try_cast("int")

    year, second = part(date_digits, 1, 4), part(time_digits, 5, 2)
    made = F.try_make_timestamp_ntz(
        year, part(date_digits, 5, 2), part(date_digits, 7, 2),
        part(time_digits, 1, 2), part(time_digits, 3, 2), second)
    # Spark takes second 60 for the next minute and knows a year 0; calendars have neither.
    return F.when((year >= 1) & (second < 60), made)


def lineage(path: Column) -> tuple[Column, Column]:
    """(product_model, work_order) from the folders above a log file.

    If the parent folder looks like a work order and there is a folder above it,
    the parent is the work order and the grandparent the product; otherwise the
    parent is the product and the work order is unknown.
    """
    parts = F.split(path, "/")
    n = F.size(parts)
    parent = F.when(n >= 2, F.element_at(parts, -2))
    grand = F.when(n >= 3, F.element_at(parts, -3))
    is_wo = parent.rlike(WORK_ORDER_FOLDER_RE) & (n >= 3)
    product = F.when(is_wo, grand).otherwise(parent)
    work_order = F.when(is_wo, parent)
    return product, work_order
