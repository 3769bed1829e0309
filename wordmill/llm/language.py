"""Language identification by cross-parsing.

Labelled text of each language goes into a suffix automaton, which accepts
exactly the substrings of that text.  A document is then cut greedily into the
longest phrases the automaton accepts.  Text in the same language shares long
substrings with the sample, so the language that needs fewest phrases wins.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType
from pyspark.sql.window import Window

from wordmill.llm.common import text_slices, with_fields

UNDETERMINED = "und"
STRIP = 256  # characters a lane parses; phrases end at its border
COMMON = 250  # letters with a column of their own in the tables


def _letters_only(text: str) -> str:
    """Lower-case text in which any run of other characters is one space."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the minimal automaton of all substrings; state 0 is the start."""
    follow: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for char in text:
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and char not in follow[at]:
            follow[at][char] = state
            at = link[at]
        if at != -1:
            target = follow[at][char]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                clone = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at != -1 and follow[at].get(char) == target:
                    follow[at][char] = clone
                    at = link[at]
                link[target] = link[state] = clone
        last = state
    return follow


class PhraseCounter:
    """Counts the phrases of many texts at once, for each language.

    Every letter of the samples has a class.  For the commonest,
    ``table[state, class]`` holds the next state, already multiplied by the
    table's width, and a lowest bit that says that a phrase ended.  Scripts
    with thousands of letters would make the table huge, so the steps of all
    other letters are a sorted list.
    """

    def __init__(self, samples: dict[str, str], common: int = COMMON):
        self.languages = sorted(samples)
        seen = Counter("".join(samples.values()))
        seen.pop(" ", None)
        letters = [c for c, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0]))]
        # Class 0 pads, 1 is the space between words, 2 any letter not seen.
        self.classes = {" ": 1, **{c: i for i, c in enumerate(letters, 3)}}
        self.width = min(len(letters), common) + 3
        kind = np.min_scalar_type(len(letters) + 3)
        self.lookup = np.array([2 if chr(i).isalpha() else 1 for i in range(sys.maxunicode + 1)], kind)
        self.lookup[[ord(c) for c in self.classes]] = list(self.classes.values())
        self.tables = [self._table(suffix_automaton(samples[name])) for name in self.languages]
        # A longer sample offers longer phrases; pointing into it costs more.
        self.costs = np.array([math.log(len(samples[name]) + 2) for name in self.languages])

    def _table(self, follow: list[dict[str, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The table, the sorted keys and next states of rare letters' steps, and where each letter starts a phrase."""
        first = np.ones(len(self.classes) + 2, np.int32)  # after a phrase ends, its next letter starts another
        first[0] = 0
        for char, state in follow[0].items():
            first[self.classes[char]] = (state * self.width) << 1 | 1
        table = np.tile(first[: self.width], (len(follow), 1))
        rare = []
        for state, steps in enumerate(follow):
            for char, following in steps.items():
                letter, step = self.classes[char], (following * self.width) << 1
                if letter < self.width:
                    table[state, letter] = step
                else:
                    rare.append((state * self.width * len(first) + letter, step))
        keys, steps = np.array(sorted(rare) or [(-1, 0)], np.int64).T.copy()
        return table.ravel(), keys, steps.astype(np.int32), first

    def _codes(self, text: str) -> np.ndarray:
        codes = self.lookup[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        space = codes == 1
        return codes[~(space & np.concatenate([[True], space[:-1]]))]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters of each text, and its phrases by language (texts x languages)."""
        codes = [self._codes(text) for text in texts]
        letters = np.array([np.count_nonzero(c > 1) for c in codes], np.int64)
        strips = np.array([-(-len(c) // STRIP) for c in codes], np.int64)
        counts = np.zeros((len(texts), len(self.languages)))
        if not strips.sum():
            return letters, counts
        lanes = np.zeros((strips.sum(), STRIP), self.lookup.dtype)
        flat, at = lanes.ravel(), 0
        for code, n in zip(codes, strips):
            flat[at: at + len(code)] = code
            at += n * STRIP
        columns = np.ascontiguousarray(lanes.T)
        owner = np.repeat(np.arange(len(texts)), strips)
        # Lanes with a rare letter, by column; the table is asked for an unseen one there.
        rare = [np.flatnonzero(column >= self.width) for column in columns]
        letters_there = [column[lanes].astype(np.int64) for column, lanes in zip(columns, rare)]
        for column, lanes in zip(columns, rare):
            column[lanes] = 2
        for k, (table, keys, steps, first) in enumerate(self.tables):
            state = np.zeros(len(owner), np.int32)
            ended = np.ones(len(owner), np.int32)
            for column, lanes, letter in zip(columns, rare, letters_there):
                before, state = state, table.take((state >> 1) + column)
                if lanes.size:
                    wanted = (before[lanes] >> 1).astype(np.int64) * len(first) + letter
                    at = np.minimum(keys.searchsorted(wanted), len(keys) - 1)
                    state[lanes] = np.where(keys[at] == wanted, steps[at], first[letter])
                ended += state & 1
            counts[:, k] = np.bincount(owner, ended, len(texts))
        return letters, counts


def language_samples(labelled: DataFrame, docs_per_language: int = 40, sample_chars: int = 20_000,
                     id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, str]:
    """Up to ``sample_chars`` letters of text per label, from documents chosen by hash.

    The sample is bounded by its parameters, so it may pass through the
    driver; only ids take part in the choice, not texts.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    keys = rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).where("id is not null")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = keys.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= docs_per_language)
    ids = [row.id for row in chosen.select("id").distinct().collect()]
    found = rows.where(F.col(id_col).isin(ids)).select(
        F.col(lang_col), F.substring(F.col(text_col), 1, 4 * sample_chars), F.xxhash64(F.col(id_col))).distinct().collect()
    samples: dict[str, str] = {}
    for lang, text, _ in sorted(found, key=lambda r: (r[0], r[2], r[1])):
        if len(samples.get(lang, "")) < sample_chars:
            samples[lang] = f"{samples.get(lang, '')} {_letters_only(text)}".strip()[:sample_chars]
    return {lang: text for lang, text in samples.items() if text}


def identify(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` appended, judged by whole texts.

    The score is the share of phrases the best language saves over the
    second best (1 when there is no other).  Texts that are null or without a
    letter, and all texts when there is no sample, give ``und`` with score 0.
    Ties go to the first label in code point order.  Columns of these names in
    ``docs`` are replaced; equal texts get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PhraseCounter(samples)) if samples else None
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            texts = [text or "" for text in batch.column(text_col).to_pylist()]
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if shared is not None:
                counter = shared.value
                letters, counts = counter.phrases(texts)
                costs = counts * counter.costs
                best = costs.argmin(axis=1)
                ordered = np.sort(costs, axis=1)
                scores = 1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9) if costs.shape[1] > 1 else np.ones(len(texts))
                scores = np.where(letters > 0, scores, 0.0)
                names = [counter.languages[b] if n else UNDETERMINED for b, n in zip(best, letters)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*kept, "lang_pred", "score"],
            )

    source = docs.select(*kept)
    return source.mapInArrow(judge, with_fields(source, lang_pred=StringType(), score=DoubleType()))
