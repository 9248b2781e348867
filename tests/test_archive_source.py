"""Reading a log archive from disk gives the same records as the stored archive table."""

import os

from pyspark.sql import functions as F

from tests.helpers import rows_of
from yieldlab.operators import extract
from yieldlab.plans import ingest
from yieldlab.sources.archive import read_archive
from yieldlab.sources.tables import read_log_files


def _materialise(spark, data_dir, root):
    for r in read_log_files(spark, data_dir).select("path", "content").collect():
        target = root + r["path"]
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(bytes(r["content"]))


def test_disk_archive_matches_table(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    root = str(tmp_path / "archive")
    _materialise(spark, d, root)
    cols = ["file_name", "reason", "sn", "test_time", "file_hash", "avg_24g", "std_5g",
            "bt_avg_latency", "raw_log", "product_model", "work_order"]
    from_disk = extract.parse_logs(read_archive(spark, root)).select(
        F.regexp_replace("path", "^" + root, "").alias("path"), *cols)
    from_table = extract.parse_logs(read_log_files(spark, d)).select("path", *cols)
    assert rows_of(from_disk) == rows_of(from_table)


def test_ingest_archive_dir_equals_table_ingest(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    root = str(tmp_path / "archive")
    _materialise(spark, d, root)
    got = ingest.ingest_archive_dir(spark, root, f"{d}/test_record.parquet",
                                    out_dir=str(tmp_path / "out"))
    want = ingest.ingest_logs_append(spark, d, out_dir=str(tmp_path / "want"))
    key = ["id", "file_hash", "sn", "avg_5g", "product_model"]
    assert rows_of(got.select(*key)) == rows_of(want.select(*key))


def test_empty_files_are_read(spark, tmp_path):
    root = tmp_path / "arch" / "MODEL-A"
    root.mkdir(parents=True)
    # Made-up log names for the test; one file is empty, one holds a byte.
    (root / "20260101_000000_1_AA_BB_PASS.txt").write_bytes(b"")
    (root / "20260101_000001_2_AA_BB_FAIL.txt").write_bytes(b"x")
    files = read_archive(spark, str(tmp_path / "arch"))
    got = {r["path"].rsplit("/", 1)[-1]: r["length"] for r in files.collect()}
    assert got == {"20260101_000000_1_AA_BB_PASS.txt": 0, "20260101_000001_2_AA_BB_FAIL.txt": 1}
    parsed = {r["sn"]: r for r in extract.parse_logs(files).collect()}
    assert parsed["1"]["reason"] is None and parsed["1"]["samples_24g"] == 0


def test_nested_folders_hidden_names_and_globs(spark, tmp_path):
    for name in ("a b.txt", "x/1.TXT", "x/y/z/2.txt", "x/y/3.csv", "x/_hidden/4.txt", "x/.5.txt"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(name.encode())
    (tmp_path / "empty").mkdir()
    got = {r["path"][len(str(tmp_path)) + 1:]: bytes(r["content"]) for r in read_archive(spark, str(tmp_path), "*.[tT][xX][tT]").collect()}
    assert got == {n: n.encode() for n in ("a b.txt", "x/1.TXT", "x/y/z/2.txt")}
