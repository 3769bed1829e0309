"""Group near-duplicate documents by the share of word shingles they have in common.

1. Every distinct shingle set gets 64 MinHash minima.  Bands of three minima
   propose candidates; the low four bits of each minimum are packed into a
   256-bit sketch that estimates the similarity by counting equal fields.
2. Each band bucket links its members to the smallest id only, so a bucket of
   n texts proposes n - 1 pairs, not n squared.
3. Pairs whose estimate is near enough are confirmed on the full sets, and
   connected components are built from the confirmed links.
4. Documents that share a pivot but are still in several components are
   compared across these on their full sets, block by block.  Within a
   component nothing is left to find, so no link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wordmill.llm.common import maybe_among, saved, text_slices

MINIMA, BAND_ROWS, FIELD_BITS = 64, 3, 4
BANDS = MINIMA // BAND_ROWS  # at similarity 0.75 a pair shares none once in 100,000 cases
WORDS = MINIMA * FIELD_BITS // 64  # 64-bit words of a sketch
# Estimates vary by about 0.055 around the similarity; a pair is confirmed
# from five times that below the threshold.
MARGIN = 0.3
PIVOT_SHARE = 1000  # documents compared with one copy of a pivot's text
BLOCK = 1000  # documents with one pivot that are compared with as many others at once
BLOCK_SHINGLES = 2_000_000  # shingles these hold together, about, so that long texts come in smaller blocks
COLUMNS = 4096  # shingles counted at once

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_SEEDS = np.random.default_rng(20260).integers(1, 1 << 32, (2, MINIMA, 1), dtype=np.uint32) | np.uint32(1)
_HASHED_WORDS = 1 << 16  # words hashed at once, which bounds memory for very long texts
_LOW_BITS = 0x1111111111111111


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words, A-Z lower-cased.

    A text of fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(size, len(words))
    hashes = []
    for first in range(0, len(words) - size + 1 if words else 0, _HASHED_WORDS):
        line = np.frombuffer(b" ".join(words[first: first + _HASHED_WORDS + size - 1]), np.uint8)
        spaces = np.flatnonzero(line == 32)
        starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(line)]])
        # A shingle is a difference of prefix sums of a polynomial, moved to place 0.
        powers = np.cumprod(np.full(len(line), _MULTIPLIER))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((line.astype(np.uint64) + np.uint64(1)) * powers)])
        back = np.cumprod(np.full(len(line) + 1, _INVERSE))
        starts, ends = starts[: len(starts) - size + 1], ends[size - 1:]
        hashes.append(_mixed((sums[ends] - sums[starts]) * back[starts]))
    return np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)


def sketch(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and the packed low bits of the minima of a non-empty set."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 4096):
        least = np.minimum(least, (values[start: start + 4096] * _SEEDS[0] + _SEEDS[1]).min(axis=1))
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
        keys = _mixed(keys * _MULTIPLIER + row)
    fields = (least & np.uint32((1 << FIELD_BITS) - 1)).astype(np.uint64).reshape(WORDS, -1)
    places = np.arange(fields.shape[1], dtype=np.uint64) * np.uint64(FIELD_BITS)
    return keys.view(np.int64), (fields << places).sum(axis=1, dtype=np.uint64).view(np.int64)


def _similarity(equal):
    """Similarity from the number of equal fields, less those equal by chance."""
    chance = 1 / (1 << FIELD_BITS)
    return (equal / MINIMA - chance) / (1 - chance)


def _estimate(left: str, right: str) -> Column:
    different = F.lit(0)
    for i in range(WORDS):
        x = F.col(f"{left}.sketch")[i].bitwiseXOR(F.col(f"{right}.sketch")[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(_LOW_BITS))
        different = different + F.bit_count(x)
    return _similarity(F.lit(MINIMA) - different)


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``n`` shingles, ``digest`` of the set, ``bands`` and ``sketch`` of every text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            counts, digests, bands, sketches = [], [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text, size)
                keys, packed = sketch(found) if len(found) else (None, None)
                counts.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                bands.append(keys)
                sketches.append(packed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                names=["id", "n", "digest", "bands", "sketch"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(hashed, f"id {kind}, n long, digest binary, bands array<long>, sketch array<long>")


def _texts_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` is in ``wanted``, and a few others."""
    return maybe_among(docs, wanted, "id").where("_maybe").drop("_maybe")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that share ``percent`` of their shingles.

    Each text is fetched once for every group it is compared in.  A group is
    one text ``b`` and a bounded share of its partners, streamed past it.
    """
    shares = pairs.groupBy("b").agg(F.ceil(F.count("*") / PIVOT_SHARE).alias("shares"))
    dealt = pairs.join(shares, "b").select("a", "b", F.pmod(F.xxhash64("a"), "shares").alias("share"))
    wanted = dealt.select(F.col("a").alias("id"), "b", "share", F.lit(1).alias("role")).union(
        dealt.select("b", F.col("b").alias("pivot"), "share", F.lit(0)).distinct())
    compared = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    texts = wanted.join(_texts_of(compared, docs), "id").repartition("b", "share").sortWithinPartitions("b", "share", "role")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = own = None
        for batch in text_slices(batches, "text"):
            links = []
            for row, (b, share, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("b", "share", "role", "text")))):
                if role == 0:
                    group, own = (b, share), shingles(text, size)
                elif group == (b, share):
                    other = shingles(text, size)
                    common = len(np.intersect1d(own, other, assume_unique=True))
                    if 100 * common >= percent * (len(own) + len(other) - common):
                        links.append(row)
            found = batch.take(pa.array(links, pa.int64()))
            yield pa.RecordBatch.from_arrays([found.column("id"), found.column("b")], names=["a", "b"])

    kind = docs.schema["id"].dataType.simpleString()
    return texts.select("id", "b", "share", "role", "text").mapInArrow(compare, f"a {kind}, b {kind}")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable id, for every node of ``links`` (``a``, ``b``).

    Each round links every node's larger neighbours, then its smaller ones,
    to the least of them, until the links are stars around the smallest ids.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("low"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = small.union(least).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = now


def _bridges(ids: list, labels: list, blocks: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links that join different components among documents compared at once.

    Shared shingles are counted exactly for all pairs of the first and last
    block, by multiplying membership matrices a few thousand shingles at a
    time.  One link is given for each join, not one for each similar pair.
    """
    left, right = (np.flatnonzero(np.array(blocks) == block) for block in (min(blocks), max(blocks)))
    _, component = np.unique(np.array(labels), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1  # only shingles of several documents count
    owners, shingle = owners[times[shingle] > 1], number[shingle[times[shingle] > 1]]
    order = np.argsort(shingle, kind="stable")
    owners, shingle = owners[order], shingle[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, COLUMNS):
        at = slice(*np.searchsorted(shingle, [first, first + COLUMNS]))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owners[at], shingle[at] - first] = 1
        common += held[left] @ held[right].T
    sizes = np.array([len(s) for s in sets])
    alike = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
    alike &= component[left][:, None] != component[right]
    one, two = np.nonzero(alike)
    _, first = np.unique(component[left[one]] * len(sets) + component[right[two]], return_index=True)
    root, links = list(range(len(sets))), []

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for pair in first:
        a, b = left[one[pair]], right[two[pair]]
        x, y = top(component[a]), top(component[b])
        if x != y:
            root[x] = y
            links.append((ids[a], ids[b]))
    return links


def _across(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links between different components among documents with one pivot.

    ``members`` has ``pivot``, ``id``, ``n`` shingles and ``component``.  A
    pivot's largest component is compared with the rest only, never with
    itself, so a few strangers in a huge family cost one pass over it.  The
    pivots left to compare are stored, so that Spark can send a short list of
    them to the members instead of gathering a pivot's members in one task.
    """
    def blocks(number: str, n: str) -> Column:
        return F.ceil(F.greatest(F.col(number) / BLOCK, F.col(n) / BLOCK_SHINGLES)).cast("int")

    sizes = members.groupBy("pivot", "component").agg(F.count("*").alias("number"), F.sum("n").alias("n"))
    several = saved(
        sizes.groupBy("pivot").agg(
            F.count("*").alias("components"), F.sum("number").alias("number"), F.sum("n").alias("n"),
            F.max(F.struct("n", "number", "component")).alias("main"))
        .where("components > 1").withColumn("others", F.col("number") - F.col("main.number"))
        .withColumn("others_n", F.col("n") - F.col("main.n"))
        # The rest comes in blocks from 0, the main component in those after; what fits one block stays together.
        .select("pivot", F.col("main.component").alias("main"), blocks("others", "others_n").alias("rest"),
                F.when(blocks("number", "n") > 1, blocks("main.number", "main.n")).otherwise(0).alias("more")),
        "mixed-pivots")
    place, in_main = F.xxhash64("id"), (F.col("component") == F.col("main")) & (F.col("more") > 0)
    own = F.when(in_main, F.col("rest") + F.pmod(place, F.greatest("more", F.lit(1)))).otherwise(F.pmod(place, "rest"))
    last = F.when(in_main, F.col("rest")).otherwise(F.col("rest") + F.col("more")) - 1
    dealt = (
        members.join(several, "pivot").withColumn("own", own.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .select("pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "component")
    ).checkpoint()
    keys = ("pivot", "i", "j")
    texts = dealt.join(_texts_of(dealt, docs), "id").repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, ([], [], [], [])

        def links() -> pa.RecordBatch:
            found = _bridges(*held, percent) if len(held[0]) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([link[side] for link in found], id_type) for side in (0, 1)], names=["a", "b"])

        for batch in text_slices(batches, "text"):
            id_type = batch.column("id").type
            for *key, own, id_, component, text in zip(
                    *(batch.column(c).to_pylist() for c in (*keys, "own", "id", "component", "text"))):
                if key != group:
                    if group:
                        yield links()
                    group, held = key, ([], [], [], [])
                for values, value in zip(held, (id_, component, own, shingles(text, size))):
                    values.append(value)
        if group:
            yield links()

    kind = docs.schema["id"].dataType.simpleString()
    return texts.select(*keys, "own", "id", "component", "text").mapInArrow(compare, f"a {kind}, b {kind}")


def group(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are linked when they share at least ``percent`` of the distinct
    ``size``-word shingles of both.  ``component_id`` is the smallest id
    reachable over links; ``kept`` marks the document that carries it.
    Null, empty and wordless texts have no shingles and stay alone, as do rows
    with a null id.  Rows that repeat an id count as one document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = saved(_sketched(texts, size), "shingles")
    # Equal sets need no comparison: one document stands for all of them.
    first = F.min(F.struct("id", "n", "bands", "sketch")).alias("first")
    distinct = rows.where("n > 0 and id is not null").groupBy("digest").agg(first).select("digest", "first.*").checkpoint()

    placed = distinct.select("id", "n", F.explode("bands").alias("key"))
    buckets = placed.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("members")).where("members > 1")
    members = placed.join(buckets, "key").checkpoint()

    sketches = distinct.select("id", "sketch")
    floor = percent / 100 - MARGIN
    near = (
        members.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
        .join(sketches.alias("x"), F.col("a") == F.col("x.id")).join(sketches.alias("y"), F.col("b") == F.col("y.id"))
        .where(_estimate("x", "y") >= floor).select("a", "b")
    )
    links = _confirmed(near.checkpoint(), texts, size, percent).distinct().checkpoint()
    found = components(links)

    # Buckets of two have had their only pair compared.
    labelled = members.where("members > 2").select("pivot", "id", "n").distinct().join(
        found, F.col("id") == F.col("node"), "left").select("pivot", "id", "n", F.coalesce("component", "id").alias("component"))
    more = _across(labelled, texts, size, percent).checkpoint()
    if not more.isEmpty():
        found = components(links.union(more))

    owner = distinct.select("digest", F.col("id").alias("owner")).join(found, F.col("owner") == F.col("node"), "left")
    owner = owner.select("digest", F.coalesce("component", "owner").alias("component"))
    component = F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.coalesce("component", "id")).otherwise(F.col("id"))
    return rows.select("id", "n", "digest").join(owner, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))


def deduplicated(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates; columns unchanged.

    Rows with a null id and texts without words all stay.  Rows that repeat an
    id are one document, so they stay or go together.
    """
    dropped = saved(group(docs, size, percent, id_col, text_col).where("not kept").select(F.col(id_col)), "dropped-near-copies")
    judged = maybe_among(docs, dropped, id_col)
    unsure = judged.where("_maybe").join(dropped, id_col, "left_anti")
    return judged.where("not _maybe").select(*docs.columns).unionAll(unsure.select(*docs.columns))
