"""Searches and vocabulary reports against their SQL and against plain Python."""

from __future__ import annotations

import os
import random
import re

import pytest
from wordmill import session
from wordmill.operators import places

# Invented lines: overlapping hits, characters beyond 16 bits, combining marks, glob and regex characters.
LINES = ["the the the cat", "a b a b a", "ananan banana", "数据库 数据😀数据", "😀😀😀", "é é", "a.b*c[d]", "", " \t ", None, "x", "the\tthe\f the",
         "a.b*c[d]", "tail ends: ab"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i % 3, i, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame([*rows, rows[0], rows[3]], "file_id long, byte_offset long, line string")


def test_substrings_of_any_length_are_found_where_reading_finds_them(spark, scratch, lines):
    index = places.write_substring_index(lines, f"{scratch}/index")
    strings = ["a", "an", "ana", "anan", "anana", "数据", "😀", "😀😀", "😀数据", "́", ".b*", "[d]", " ", "the the", "the\tthe", "b", "ab", "nowhere"]
    want = []
    for i, line in enumerate(LINES):
        for string in strings:
            starts = [m.start() for m in re.finditer(f"(?={re.escape(string)})", line or "")]
            if starts:
                want.append((string, i % 3, i, len(starts), starts[0]))
    assert sorted(tuple(r) for r in places.find_substrings(spark, index, strings + ["a"]).collect()) == sorted(want)
    with pytest.raises(ValueError):
        places.find_substrings(spark, index, [""])


def test_phrases_are_found_across_any_blanks(spark, scratch, lines):
    index = places.write_phrase_index(lines, f"{scratch}/index")
    phrases = ["the the", "a  b\ta", "the", " ", "数据库", "the the the the", "b b"]
    want = []
    for i, line in enumerate(LINES):
        words = re.findall(r"[^ \t\n\r\f]+", line or "")
        for phrase in phrases:
            asked = re.findall(r"[^ \t\n\r\f]+", phrase)
            starts = [at for at in range(len(words)) if asked and words[at:at + len(asked)] == asked]
            if starts:
                want.append((phrase, i % 3, i, len(starts), starts[0]))
    assert sorted(tuple(r) for r in places.find_phrases(spark, index, phrases).collect()) == sorted(want)


def test_a_search_reads_only_the_shelves_that_hold_its_parts(spark, scratch):
    # Invented lines, one file each; only one holds the searched text.
    lines = spark.createDataFrame([(i, 0, f"common words of line {i}" + " rare find" * (i == 7)) for i in range(200)],
                                  "file_id long, byte_offset long, line string")
    for write, find, text in ((places.write_phrase_index, places.find_phrases, "rare find"),
                              (places.write_substring_index, places.find_substrings, "are fi")):
        index = write(lines, f"{scratch}/{write.__name__}", 20)
        parts = spark.read.parquet(f"{index}/parts")
        # One row a shelf, however many lines hold the part.
        assert parts.where("part in ('common', 'com')").count() == parts.select("shelf").distinct().count() <= 20
        found = find(spark, index, [text])
        assert [(r.file_id, r.hits) for r in found.collect()] == [(7, 1)]
        assert "dynamicpruning" in found._jdf.queryExecution().toString()


def test_more_text_lies_on_more_shelves(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "LINES_PER_TASK", 2)
    # Invented lines, one file each.
    lines = spark.createDataFrame([(i, 0, f"line {i}") for i in range(400)], "file_id long, byte_offset long, line string")
    index = places.write_phrase_index(lines, f"{scratch}/index")
    assert spark.read.parquet(f"{index}/lines").select("shelf").distinct().count() > 100


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    if len(a) < len(b):
        return a[at:] == b[at + 1:]
    return a != b and (a[at + 1:] == b[at + 1:] or (a[at:at + 2] == b[at:at + 2][::-1] and a[at + 2:] == b[at + 2:]))
