"""Pack documents into fixed token windows: concatenate, then cut.

Two passes.  The first tokenises every document once and stores its ids with
the tokens that precede it in its partition.  Partition totals, one number
each, give every partition's offset in the one long token stream.  The second
pass cuts the stream every ``window`` tokens.  Only the last window has room
left, so padding does not grow with the input.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from wordmill.llm.common import saved, text_slices

VOCABULARY = "byte_bpe_50k"
END_ID = 0  # follows every document

# How the vocabulary splits text before merging bytes.  A white space run
# leaves its last character to the word after it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for text without white space runs; without the look-ahead the
# splitter needs no backtracking.
SPLIT_SINGLE = SPLIT.replace(r"|\s+(?!\S)", "")
LONG_RUN = 10_000  # characters
# A run of what the splitter calls white space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}+")


@lru_cache(maxsize=2)
def _encoders(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return [
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for name, pattern in (("runs", SPLIT), ("single", SPLIT_SINGLE))
    ]


@lru_cache(maxsize=2)
def _added_tokens(tokenizer_file: str) -> dict[str, int]:
    with open(tokenizer_file, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def encoder(tokenizer_dir: str):
    """Text to ids of the byte-level vocabulary; its added tokens, such as ``<|endoftext|>``, are one id each."""
    runs, single = _encoders(os.path.join(tokenizer_dir, f"{VOCABULARY}.tiktoken"))
    added = _added_tokens(os.path.join(tokenizer_dir, f"{VOCABULARY}.json"))
    split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")").split
    has_run = re.compile(r"\s\s").search

    def plain(text: str) -> list[int]:
        if not has_run(text):
            return single(text)
        if len(text) < LONG_RUN:
            return runs(text)
        # The look-ahead's memory grows with a run, so long runs are cut off first.
        ids, at = [], 0
        for run in WHITE_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            if end - run.start() >= LONG_RUN:
                ids += runs(text[at: run.start()])
                ids += single(text[run.start(): end])
                at = end
        return ids + runs(text[at:])

    def encode(text: str) -> list[int]:
        if not any(token in text for token in added):
            return plain(text)
        ids = []
        for part in split(text):
            if part in added:
                ids.append(added[part])
            elif part:
                ids += plain(part)
        return ids

    return encode


def pack(docs: DataFrame, tokenizer_dir: str | None = None, window: int = 1024,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents with their place in windows of ``window`` tokens.

    Returns one row per piece: the id column, ``start`` (the document's tokens
    before it), ``ids`` (binary, unsigned 32-bit little-endian), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``continued`` (the document
    began in an earlier window).  Windows are filled without gaps, in the order
    in which the rows are stored.

    A null or empty text is one end token.  Repeated rows are packed as often
    as they occur.  An empty table gives no rows.  Other columns are ignored.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(folder)
        part, before = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "text"):
            ids, starts = [], []
            for text in batch.column("text").to_pylist():
                tokens = array("H", ids_of(text)) if text else array("H")
                tokens.append(END_ID)
                ids.append(tokens.tobytes())
                starts.append(before)
                before += len(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(ids, pa.binary())],
                names=["id", "part", "before", "ids"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    encoded = saved(source.mapInArrow(encode, f"id {id_type}, part int, before long, ids binary"), "tokens")

    totals = encoded.groupBy("part").agg(F.max(F.col("before") + F.length("ids") / 2).cast("long")).collect()
    offsets, total = {}, 0
    for part, tokens in sorted(totals):
        offsets[part] = total
        total += tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            rows, starts, pieces, wholes, places = [], [], [], [], []
            columns = (batch.column(c).to_pylist() for c in ("part", "before", "ids"))
            for row, (part, before, raw) in enumerate(zip(*columns)):
                ids = np.frombuffer(raw, "<u2").astype("<u4").tobytes()
                place, size = offsets[part] + before, len(ids) // 4
                edges = [0, *range(window - place % window, size, window), size]
                for start, end in zip(edges, edges[1:]):
                    rows.append(row)
                    starts.append(start)
                    pieces.append(ids[4 * start: 4 * end])
                    wholes.append(size)
                    places.append(place + start)
            start, place = np.array(starts, np.int64), np.array(places, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(start), pa.array(pieces, pa.binary()),
                 pa.array(np.array([len(p) // 4 for p in pieces], np.int64)), pa.array(np.array(wholes, np.int64)),
                 pa.array(place // window), pa.array(place % window), pa.array(start > 0)],
                names=["id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset", "continued"],
            )

    return encoded.mapInArrow(
        cut,
        f"id {id_type}, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long, "
        "continued boolean",
    ).withColumnRenamed("id", id_col)
