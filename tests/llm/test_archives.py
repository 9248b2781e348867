"""Damaged and compressed archives, made up and deliberately corrupted for the test."""

import gzip

from yieldlab.llm.archives import arc_parts, arc_records, damaged_stretches, read_arc, unpacked

BODIES = [b"HTTP/1.0 200 OK\r\n\r\n" + b"line %d\n" % i * 40 for i in range(5)]


def records(lengths=None):
    text = b"1 0 Org\n"
    return [b"filedesc://t 0.0.0.0 19960101000000 text/plain %d\n%s\n" % (len(text), text)] + [
        b"http://h/%d 1.2.3.4 20010101000000 text/html %d\n%s\n" % (i, (lengths or {}).get(i, len(b)), b)
        for i, b in enumerate(BODIES)]


def read(content):
    return [int(fields[0][-1]) for _, fields, body in arc_records(content) if body == BODIES[int(fields[0][-1])]]


def test_reading_goes_on_after_damage():
    assert read(b"".join(records())) == [0, 1, 2, 3, 4]
    parts = records()
    parts[2] = parts[2].replace(b" text/html ", b"\n")
    for damaged in (b"".join(parts), b"".join(records({1: 7})), b"".join(records({1: 500})), b"".join(records({1: 10 ** 9}))):
        assert read(damaged) == [0, 2, 3, 4]
        assert [at for at, fields, _ in arc_parts(damaged) if not fields] == [damaged.index(b"http://h/1")]


def test_compressed_archives_are_read(spark):
    members = [gzip.compress(r) for r in records()]
    broken = [*members[:2], members[2][:40], *members[3:]]
    assert read(unpacked(b"".join(members))) == [0, 1, 2, 3, 4] and read(unpacked(b"".join(broken))) == [0, 2, 3, 4]
    bad = b"".join(records({1: 7}))
    table = spark.createDataFrame([("a", bytearray(b"".join(members))), ("b", bytearray(gzip.compress(bad)))], "path string, content binary")
    assert sorted(r["path"] for r in read_arc(table).select("path").collect()) == ["a"] * 5 + ["b"] * 4
    assert [tuple(r) for r in damaged_stretches(table).collect()] == [("b", bad.index(b"http://h/1"), len(records({1: 7})[2]))]
