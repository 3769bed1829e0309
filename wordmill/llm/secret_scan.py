"""Find credentials in text, by pattern and by how hard a value is to guess.

Patterns find assignments to credential names, access key ids and long
hexadecimal runs.  Values in other credential contexts (``pwd: ...``,
``passphrase is "..."``) are scored: a dynamic program splits the value into
words, dates, repeats, keyboard walks and brute-force spans so that the product
of their guesses is least.  Hard values are reported.  A word costs by its rank
among the words of all texts, so that ordinary words are easy in any language.

However many words there are, each text gets only the ranks of those that its
own possible secrets hold: these are joined with the ranked words by Spark.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import reduce
from math import log10
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from wordmill.llm.common import numbered, saved, text_slices, with_fields

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "guess")

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))

CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code|wort)?|kennwort|mot\x20de\x20passe|contrase(?:ñ|n)a|clave|pwd|secret|token"""
    r"""|(?:api|access|private)[_-]?key|credentials?|bearer)\b["']?"""
    r"""(?:\x20*(?::|=>?)\x20*|\x20+(?:is|ist|est|es)\x20+)(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"'<>]{6,}))""", re.I | re.A)
CLOSING = ".,;:)]}"  # follows a value in prose or code
HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer", "kennwort", "contrase", "clave")

# Common password words, most used first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "master", "secret", "dragon", "monkey", "letmein", "football",
    "baseball", "shadow", "sunshine", "princess", "iloveyou", "superman", "batman", "trustno", "hello", "freedom",
    "whatever", "computer", "internet", "server", "test", "user", "guest", "root", "changeme", "default",
    "summer", "winter", "spring", "autumn", "love", "money", "pass", "qwerty", "example", "value",
)
# Words that prose has after a credential's name.
PROSE_WORDS = (
    "important", "required", "invalid", "incorrect", "missing", "expired", "wrong", "optional", "correct", "valid",
    "protected", "encrypted", "empty", "needed", "stored", "hidden", "changed", "different", "generated", "disabled",
)
# Neighbouring keys, along the rows and down the columns of a keyboard, and the alphabet.
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz",
            "1qaz", "2wsx", "3edc", "4rfv", "5tgb", "6yhn", "7ujm", "8ik", "9ol")
LONGEST_UNIT = 32  # characters of a date, repeat, walk or word inside a run of letters; the run itself may be longer
CHEAPEST = 0.3  # digits of guesses that any unit costs at least
HARD = 9.0  # decimal digits of guesses from which a value counts as a secret

_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0?[1-9]|[12]\d|3[01])[-/.](?:0?[1-9]|1[0-2])[-/.](?:(?:19|20)\d\d|\d\d)")
# Scripts without spaces between words; credentials aren't written in them.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u9fff\uff00-\uff0f]+")
_LETTERS = re.compile(r"[^\W\d_]{3,}")
_WORD = re.compile(r"\b[^\W\d_]{3,}\b")

Words = Mapping[str, int]  # ranks of lower-case words, from 1
WORDS = {word: i for i, word in enumerate(COMMON_WORDS + PROSE_WORDS, 1)}


def _unit_cost(unit: str, words: Words) -> float | None:
    """Digits of guesses for ``unit`` as one word, date, repeat or walk; None if it is neither."""
    low = unit.lower()
    costs = []
    if low in words:
        costs.append(log10(words[low] + 1) + (0.3 if unit != low else 0))
    if len(unit) >= 3 and len(set(low)) == 1:
        costs.append(log10(95 * len(unit)))
    if len(unit) >= 3 and any(low in row or low[::-1] in row for row in KEY_ROWS):
        costs.append(log10(50 * len(unit)))
    if len(unit) >= 4 and _DATE.fullmatch(unit):
        costs.append(log10(200) if len(unit) == 4 else log10(200 * 365))
    return min(costs, default=None)


def guess_digits(value: str, words: Words = WORDS, enough: float = float("inf")) -> float:
    """Decimal digits of the number of guesses that find ``value``: the least over all its segmentations.

    Counting stops once every way to go on costs ``enough`` already, which
    keeps very long values cheap; the result is then at least that.
    """
    least = [0.0]
    long_runs = {m.end(): m.start() for m in _LETTERS.finditer(value) if m.end() - m.start() > LONGEST_UNIT}
    for end in range(1, len(value) + 1):
        # A character guessed alone: ten digits, else a larger alphabet.
        best = least[end - 1] + (1.0 if value[end - 1].isdigit() else 1.5)
        for start in range(max(0, end - LONGEST_UNIT), end - 2):
            cost = _unit_cost(value[start:end], words)
            if cost is not None:
                best = min(best, least[start] + cost)
        if end in long_runs and (cost := _unit_cost(value[long_runs[end]:end], words)) is not None:
            best = min(best, least[long_runs[end]] + cost)
        least.append(best)
        if best >= enough and min(least[-LONGEST_UNIT:]) >= enough and all(
                least[start] >= enough for run_end, start in long_runs.items() if start < end < run_end):
            break
    return least[-1]


def _hard(value: str, least: float, words: Words) -> bool:
    return guess_digits(_UNSPACED.sub("", value).rstrip(CLOSING), words, least) >= least


def _has_hint(text: str) -> bool:
    low = text.lower()
    return any(hint in low for hint in HINTS)


def ranked_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, rank)``: all lower-case words of all texts, the most used first.

    Words in credential contexts don't count, nor do letters in mixed case, as
    both may be secrets.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            counts: Counter[str] = Counter()
            for text in batch.column(text_col).to_pylist():
                if text:
                    counts.update(_WORD.findall(CONTEXT.sub(" ", text) if _has_hint(text) else text))
            words = [word for word in counts if word[1:] == word[1:].lower() or word.isupper()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([word.lower() for word in words], pa.string()), pa.array([counts[w] for w in words], pa.int64())],
                names=["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    totals = saved(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")
    return numbered(totals, F.desc("n"), F.col("word"), name="rank").select("word", (F.col("rank") + 1).alias("rank"))


def possible_words(text: str, least: float = HARD) -> set[str]:
    """What could be a word in a value that :func:`find_secrets` scores, in lower case.

    A value that is not hard splits into fewer than ``least / CHEAPEST`` units,
    so later runs of letters don't matter, nor do the parts of runs too long
    for so many units.
    """
    found, units = set(), int(least / CHEAPEST) + 1
    if _has_hint(text):
        for m in CONTEXT.finditer(text):
            for _, run in zip(range(units), _LETTERS.finditer(_UNSPACED.sub("", m[m.lastindex]))):
                low = run[0].lower()
                found.add(low)
                if len(low) <= units * LONGEST_UNIT:
                    found.update(low[i:j] for i in range(len(low) - 2) for j in range(i + 3, min(i + LONGEST_UNIT, len(low)) + 1))
    return found


def _with_ranks(docs: DataFrame, text_col: str, least: float) -> DataFrame:
    """``docs`` with ``_ranks``, the ranks of the words in each text's possible secrets; null without any.

    Only texts that name a credential meet the ranks; the others stay where they are.
    """
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            pairs = {(hashlib.md5(text.encode()).hexdigest(), word)
                     for text in batch.column(text_col).to_pylist() if text for word in possible_words(text, least)}
            keys, words = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(words, pa.string())], names=["_text", "word"])

    pairs = docs.select(text_col).mapInArrow(wanted, "_text string, word string").distinct()
    ranks = saved(pairs.join(ranked_words(docs, text_col), "word").groupBy("_text").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "rank"))).alias("_ranks")), "word-ranks")
    # As an array's only element, the text is put in lower case once and not for every hint.
    hinted = F.exists(F.array(F.coalesce(F.lower(text_col), F.lit(""))), lambda low: reduce(
        or_, (F.contains(low, F.lit(hint)) for hint in HINTS)))
    joined = docs.where(hinted).withColumn("_text", F.md5(text_col)).join(ranks, "_text", "left").drop("_text")
    return joined.unionByName(docs.where(~hinted), allowMissingColumns=True)


def _ranks(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words known for each text of a batch, with the built-in ones."""
    for entries in batch.column("_ranks").to_pylist():
        yield WORDS | {word: min(rank, WORDS.get(word, rank)) for word, rank in entries or ()}


def find_secrets(text: str | None, least: float = HARD, words: Words = WORDS) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by start, then kind; code points, end exclusive.

    A value that goes on where a pattern stopped is also reported as a whole.
    """
    if not text:
        return []
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if _has_hint(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        taken, hard = bytearray(len(text)), {}
        for start, _, end in found:
            taken[start:end] = b"\1" * (end - start)
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if 1 in taken[start:end]:
                # The pattern took it for a credential, so the rest is one too, however easy.
                last = end if m.lastindex < 3 else start + len(text[start:end].rstrip(CLOSING))
                secret = 0 in taken[start:last]
            else:
                value = text[start:end]
                if value not in hard:
                    hard[value] = _hard(value, least, words)
                secret = hard[value]
            if secret:
                found.append((start, 3, end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def scan(docs: DataFrame, least: float = HARD, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets`` appended: an array of (kind, start, end), by start and kind.

    A null or empty text has none.  Rows keep their columns; one called
    ``secrets`` is replaced.  The texts are read twice, first for their words.
    """
    kept = [c for c in docs.columns if c.lower() != "secrets"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text, least, words)]
                     for text, words in zip(batch.column(text_col).to_pylist(), _ranks(batch))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(spans, kind)], names=[*kept, "secrets"])

    source = docs.select(*kept)
    return _with_ranks(source, text_col, least).mapInArrow(find, with_fields(source, secrets=SPANS))


def redact(text: str | None, least: float = HARD, mark: str = "[{}]", words: Words = WORDS) -> str | None:
    """``text`` with every secret replaced by its kind in brackets; overlapping spans become one."""
    spans = find_secrets(text, least, words)
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark.format(kind)]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(docs: DataFrame, least: float = HARD, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets of ``text_col`` masked; all rows and columns stay.

    The texts are read twice, first for their words.
    """
    names = docs.columns
    at = names.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            texts = [redact(text, least, words=words) for text, words in zip(batch.column(text_col).to_pylist(), _ranks(batch))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:-1]],
                                             names=names)

    return _with_ranks(docs, text_col, least).mapInArrow(mask, docs.schema)
