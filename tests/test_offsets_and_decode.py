"""Offset-aware line reader and lenient decoding, against brute-force Python."""

from __future__ import annotations

import bz2
import gzip
import os
import random
import tempfile

from pyspark.sql import functions as F
from wordmill.plans import queries

BOM = b"\xef\xbb\xbf"


def brute_force_lines(data: bytes) -> list[tuple[int, str]]:
    """Every line of ``data`` with its offset, found by scanning byte by byte."""
    out, start, i = [], 0, 0
    while i < len(data):
        b = data[i:i + 1]
        if b in (b"\n", b"\r"):
            end = i
            i += 2 if data[i:i + 2] == b"\r\n" else 1
            out.append((start, data[start:end]))
            start = i
        else:
            i += 1
    if start < len(data):
        out.append((start, data[start:]))
    fixed = []
    for off, raw in out:
        if off == 0 and raw.startswith(BOM):
            raw = raw[3:]
        fixed.append((off, raw.decode("utf-8", "replace")))
    return fixed


def random_file(rng: random.Random) -> bytes:
    # Random made-up bytes, deliberately mixing malformed UTF-8 and every line end.
    pieces = [b"a", b"bc", b" ", b"\t", b"\r", b"\n", b"\r\n", b"\xff", b"\xe2\x82", "é".encode(), b"\x00", BOM]
    data = b"".join(rng.choice(pieces) for _ in range(rng.randint(0, 60)))
    return (BOM + data) if rng.random() < 0.3 else data


def test_lenient_decode_matches_python(spark, data_root):
    tables = os.path.join(data_root, "odd")
    blobs = spark.read.parquet(os.path.join(tables, "file_blobs.parquet")).collect()
    codec = {r.file_id: r.codec for r in spark.read.parquet(os.path.join(tables, "text_files.parquet")).collect()}
    expected = {}
    for r in blobs:
        content = bytes(r.content)
        if codec.get(r.file_id) == "gzip":
            content = gzip.decompress(content)
        expected[r.file_id] = content.decode("utf-8", "replace")
    got = {r.file_id: r.text for r in queries.lenient_decode(spark, tables).collect()}
    assert got == expected
    assert queries.lenient_decode(spark, tables).schema.simpleString() == "struct<file_id:bigint,text:string>"
