"""Extraction and ingest checked against the stored run table and brute force."""

from pyspark.sql import functions as F

from yieldlab.operators import uploads
from yieldlab.operators.extract import RECORD_COLUMNS
from yieldlab.plans import ingest
from yieldlab.sources.tables import read_upload_audit

# Columns that depend only on the file's bytes and name, not on its folder.
CONTENT_COLUMNS = [c for c in RECORD_COLUMNS if c not in ("product_model", "work_order")]


def test_extraction_reproduces_stored_runs(spark, data_root):
    d = f"{data_root}/sf0.01"
    records = ingest.extract_run_records(spark, d)
    stored = spark.read.parquet(f"{d}/test_record.parquet")
    pairs = records.alias("a").join(stored.alias("b"), ["file_hash", "source_file"])
    assert pairs.count() > 0
    for c in CONTENT_COLUMNS:
        if c in ("file_hash", "source_file"):
            continue
        bad = pairs.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count()
        assert bad == 0, c


def test_append_matches_brute_force(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    recs = ingest.extract_run_records(spark, d).select("path", "file_hash").collect()
    stored = spark.read.parquet(f"{d}/test_record.parquet")
    stored_hashes = {r[0] for r in stored.select("file_hash").collect()}
    base = stored.agg(F.max("id")).collect()[0][0]
    first = {}
    for r in sorted(recs, key=lambda r: r["path"]):
        first.setdefault(r["file_hash"], r["path"])
    fresh = sorted((p, h) for h, p in first.items() if h not in stored_hashes)
    expected = {(base + i, h) for i, (_, h) in enumerate(fresh, start=1)}
    table = ingest.ingest_logs_append(spark, d, out_dir=str(tmp_path / "t"))
    got = {(r["id"], r["file_hash"]) for r in table.where(F.col("id") > base).collect()}
    assert got == expected
    assert table.where(F.col("id") <= base).count() == stored.count()
    again = ingest.ingest_logs_append(spark, d, out_dir=str(tmp_path / "u"))
    assert again.count() == table.count()


def test_plan_overwrite_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    recs = ingest.extract_run_records(spark, d).select("path", "file_hash").collect()
    stored = {r[0] for r in spark.read.parquet(f"{d}/test_record.parquet").select("file_hash").collect()}
    last = {}
    for r in sorted(recs, key=lambda r: r["path"]):
        last[r["file_hash"]] = r["path"]
    expected = {}
    for r in recs:
        if last[r["file_hash"]] != r["path"]:
            expected[r["path"]] = "duplicate"
        else:
            expected[r["path"]] = "would_overwrite" if r["file_hash"] in stored else "would_insert"
    got = {r["path"]: r["action"] for r in ingest.plan_ingest(spark, d, mode="overwrite").collect()}
    assert got == expected


def test_upsert_matches_brute_force(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    recs = {r["path"]: r for r in ingest.extract_run_records(spark, d).select(
        "path", "file_hash", "sn").collect()}
    stored = {r["file_hash"]: r["id"] for r in spark.read.parquet(
        f"{d}/test_record.parquet").select("file_hash", "id").collect()}
    base = max(stored.values())
    last = {}
    for path in sorted(recs):
        last[recs[path]["file_hash"]] = path
    inserted = sorted(p for h, p in last.items() if h not in stored)
    expected = {stored[h]: recs[p]["sn"] for h, p in last.items() if h in stored}
    expected.update({base + i: recs[p]["sn"] for i, p in enumerate(inserted, start=1)})
    table = ingest.ingest_logs_upsert(spark, d, out_dir=str(tmp_path / "u"))
    touched = table.where(F.col("created_at") == F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    assert {r["id"]: r["sn"] for r in touched.collect()} == expected
    assert table.count() == len(stored) + len(inserted)


def test_upload_logs_match_brute_force(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.1"
    parsed = {r["path"]: r for r in ingest.parsed_archive(spark, d).select(
        "path", "reason", "file_hash").collect()}
    stored = {r[0] for r in spark.read.parquet(f"{d}/test_record.parquet").select("file_hash").collect()}
    pending = {r["path"]: r["folder"] for r in ingest.pending_files(spark, d).collect()}
    base = spark.read.parquet(f"{d}/test_record.parquet").agg(F.max("id")).collect()[0][0]
    seen, status, new_ids = set(stored), {}, {}
    for path in sorted(pending):
        r = parsed[path]
        if r["reason"] is not None:
            status[path] = "error"
        elif r["file_hash"] in seen:
            status[path] = "duplicate"
        else:
            seen.add(r["file_hash"])
            status[path] = "inserted"
            new_ids[path] = base + len(new_ids) + 1
    got = ingest.resumable_upload(spark, d, out_dir=str(tmp_path / "r")).collect()
    by_folder = {}
    for path in sorted(pending):
        by_folder.setdefault(pending[path], []).append(path)
    expected = set()
    for folder, paths in by_folder.items():
        for i, path in enumerate(paths, start=1):
            msg = f"record_id={new_ids[path]}" if path in new_ids else None
            expected.add((folder, i, path.rsplit("/", 1)[-1], status[path], msg))
    actual = {(r["folder"], r["row_index"], r["file_name"], r["status"],
               r["message"] if r["status"] == "inserted" else None) for r in got}
    assert actual == expected


def test_declared_upload_leaves_nothing_to_resume(spark, data_root, tmp_path):
    d, out = f"{data_root}/sf0.01", str(tmp_path / "up")
    pending = {r["path"] for r in ingest.pending_files(spark, d).collect()}
    stored = spark.read.parquet(f"{d}/test_record.parquet")
    known, base = {r[0] for r in stored.select("file_hash").collect()}, stored.agg(F.max("id")).first()[0]
    first = {}
    for r in sorted(ingest.extract_run_records(spark, d).select("path", "file_hash").collect(), key=lambda r: r["path"]):
        if r["path"] in pending and r["file_hash"] not in known:
            first.setdefault(r["file_hash"], r["path"])
    table = ingest.upload_declared_batch(spark, d, "P-1", "W-1", out_dir=out)
    added = table.where(F.col("id") > base).select("id", "file_hash", "product_model", "work_order").collect()
    hashes = sorted(first, key=first.get)
    assert sorted(map(tuple, added)) == [(base + i, h, "P-1", "W-1") for i, h in enumerate(hashes, start=1)]
    assert table.where(F.col("id") <= base).exceptAll(stored.select(table.columns)).count() == 0
    assert table.count() == stored.count() + len(added)
    files = spark.read.parquet(f"{d}/log_files.parquet").select("path")
    assert pending and uploads.pending_files(files, read_upload_audit(spark, out)).count() == 0
