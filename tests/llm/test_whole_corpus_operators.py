"""Exact duplicates, the dataset manifest and ranked search against brute force.

Texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wordmill.llm import exact_duplicates, lexical_search, manifest
from wordmill.sinks import fs

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# The last three columns clash with names that the operators use inside.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, node string"


def rows_of(count: int, seed: int = 1) -> list[tuple]:
    """Documents with null, blank, equal and very long texts, upper case, and one source that holds a third."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeÄéß數0", k=draw.randint(1, 4))) for _ in range(300)]
    texts = [None, "", " \t\n", "Same text.", "same TEXT.", "SAME text.", "É é", "é é", "x" * 70_000, "w " * 30_000]
    rows = []
    for i in range(count):
        text = draw.choice(texts) if i % 3 == 0 else " ".join(draw.choices(vocabulary, k=draw.randint(1, 80))).title()
        source = draw.choice([None, "", "big", "big", "big", "ü", *(f"s{n}" for n in range(5))])
        rows.append((i, text, draw.choice([None, "en"]), source, draw.choice([None, i]), "clash", "clash", "clash"))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows_of(700), DOCS).repartition(5)


@pytest.mark.parametrize("slice_blocks", [1, 1 << 14])
def test_equal_texts_are_grouped_whole(spark, docs, monkeypatch, slice_blocks):
    # Small blocks, so that the filter has several slices.
    monkeypatch.setattr(exact_duplicates, "CELLS_PER_ROW", 400)
    monkeypatch.setattr(exact_duplicates, "SLICE_BLOCKS", slice_blocks)
    groups = defaultdict(list)
    for row in docs.select("doc_id", "text").collect():
        groups[hashlib.sha256((row.text or "").translate(LOWER).encode()).digest()].append(row.doc_id)
    want = {(i, max(ids), len(ids), i == max(ids), digest) for digest, ids in groups.items() for i in ids}
    assert {(*r[:4], bytes(r.digest)) for r in exact_duplicates.group(docs).collect()} == want
    left = exact_duplicates.deduplicated(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(ids) for ids in groups.values())


def test_only_rows_that_may_repeat_are_grouped(spark):
    docs = spark.range(20_000).select("id", F.concat(F.lit("text "), F.greatest("id", F.lit(100))).alias("text"))
    digests = exact_duplicates.text_digests(docs, "id", "text")
    judged = exact_duplicates.maybe_repeated(digests, 20_000)
    assert judged.where("id <= 100 and not again").count() == 0
    assert judged.where("id > 100 and again").count() < 400


def test_rows_with_equal_or_null_ids_and_an_empty_table(spark, docs):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, "b"), (2, "c")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_duplicates.group(rows).collect())
    assert got == [("1", "1", 3, True), ("1", "1", 3, True), ("2", "2", 1, True), ("None", "1", 3, False), ("None", "None", 1, True)]
    assert exact_duplicates.group(docs.limit(0)).count() == 0


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest_of("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    out = []
    for nodes in levels[:-1]:
        first = at // 16 * 16
        out.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 16])))
        at //= 16
    return out


@pytest.mark.parametrize("step", [1, 3])
def test_proofs_equal_those_of_whole_trees(spark, scratch, docs, monkeypatch, step):
    # With one level a step, every level is stored and proofs cross several of them.
    monkeypatch.setattr(manifest, "STEP", step)
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    leaves = docs.withColumn("leaf", manifest.leaf(*map(F.col, fields)))
    by_source = defaultdict(list)
    for row in docs.select(*fields).collect():
        leaf = digest_of("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        by_source[row.source].append((row.doc_id, leaf))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([leaf for _, leaf in sorted(by_source[s])]) for s in order}
    top = levels_of([trees[s][-1][0] for s in order])
    want = {}
    for place, source in enumerate(order):
        for at, (doc_id, leaf) in enumerate(sorted(by_source[source])):
            want[doc_id] = (leaf, trees[source][-1][0], top[-1][0], siblings(trees[source], at) + siblings(top, place))

    manifest.write(leaves, f"{scratch}/manifest")
    proven = manifest.proofs(spark, f"{scratch}/manifest").withColumns({
        "intact": manifest.folded(F.col("leaf"), F.col("proof")),
        "changed": manifest.folded(manifest.leaf(F.lit("other")), F.col("proof"))}).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(level) for level in r.proof]) for r in proven} == want
    assert all(r.intact == r.root != r.changed for r in proven)
    with pytest.raises(fs.OutputExistsError):
        manifest.write(leaves, f"{scratch}/manifest")


def test_manifest_of_one_and_of_no_document(spark, scratch):
    one = spark.createDataFrame([(None, None, "ab")], "doc_id long, source string, leaf string")
    manifest.write(one, f"{scratch}/one")
    row = manifest.proofs(spark, f"{scratch}/one").first()
    assert (row.root, row.subroot, row.proof) == ("ab", "ab", [])
    manifest.write(one.limit(0), f"{scratch}/none")
    assert manifest.proofs(spark, f"{scratch}/none").count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """The best documents of each query, found by scoring all of them."""
    counts = [(doc_id, terms(text)) for doc_id, text in docs]
    total_docs, total_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held_by = Counter(term for _, c in counts for term in c)
    out = []
    for query, text in queries:
        scores = []
        for doc_id, c in counts:
            length = 25 + 75 * c.total() * total_docs // total_terms
            score = sum(
                times * math.floor(1000 * math.log((2 * total_docs + 2) / (2 * held_by[t] + 1)))
                * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length)) for t, times in terms(text).items() if t in c)
            if score:
                scores.append((-score, doc_id))
        out += [(query, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_finds_what_scoring_every_document_finds(spark, scratch, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 15)
    texts = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    asked = [(i, text) for i, text in texts[:30]] + [(100, "same same SAME text"), (101, "notfound"), (102, "w")]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    lexical_search.write_index(docs, f"{scratch}/index")
    for k in (1, 10):
        got = lexical_search.search(spark, f"{scratch}/index", queries, k)
        assert sorted(tuple(r) for r in got.collect()) == sorted(ranked(texts, asked, k))
    assert got.schema.simpleString() == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    assert lexical_search.search(spark, f"{scratch}/index", queries.limit(0)).count() == 0
    lexical_search.write_index(docs.limit(0), f"{scratch}/empty")
    assert lexical_search.search(spark, f"{scratch}/empty", queries).count() == 0
