"""Ready-made reports over the word-count service's tables.

Every function here takes ``(spark, tables_dir)``, reads the Parquet tables in
that folder and returns a lazy DataFrame.  Where a report's result can be
stated in SQL, the SQL sits beside it as a constant named for what it
computes; the tests run it in DuckDB over the same tables and compare.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wordmill.functions.tokens import TOKEN_PATTERN
from wordmill.operators import counts, custom
from wordmill.operators.tokens import token_pairs, tokenize
from wordmill.operators.word_index import write_word_index
from wordmill.plans import jobs
from wordmill.session import new_scratch_dir, read_table, spread
from wordmill.sinks.kvtext import read_kv_text, write_kv_text
from wordmill.sources.blobs import decode_blobs

# Shared SQL prelude: the tokens of every text_lines row, repeats kept.
_TOKENS_CTE = r"""
WITH tok AS (
  SELECT file_id, byte_offset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
  FROM text_lines
)
"""

WORD_COUNT_SQL = _TOKENS_CTE + r"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tok GROUP BY word
"""

TOKEN_PAIRS_SQL = _TOKENS_CTE + r"""
SELECT word, CAST(1 AS INTEGER) AS one FROM tok
"""

TOKENIZE_SQL = r"""
SELECT file_id, byte_offset, CAST(pos - 1 AS INTEGER) AS pos, ws[pos] AS word
FROM (
  SELECT file_id, byte_offset, ws, unnest(generate_series(1, len(ws))) AS pos
  FROM (SELECT file_id, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS ws
        FROM text_lines WHERE line IS NOT NULL)
  WHERE len(ws) > 0
)
"""

DISTINCT_TOKENS_SQL = _TOKENS_CTE + r"""
SELECT DISTINCT word FROM tok
"""

DEDUP_LINES_SQL = r"""
SELECT line, CAST(count(*) AS BIGINT) AS cnt FROM text_lines WHERE line IS NOT NULL GROUP BY line
"""

DEDUP_THEN_WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM (SELECT DISTINCT line FROM text_lines WHERE line IS NOT NULL))
GROUP BY word
"""

SORTED_COUNTS_SQL = WORD_COUNT_SQL + r"""
ORDER BY encode(word)
"""

SUM_BY_KEY_SQL = r"""
SELECT key, CAST(coalesce(sum(CAST(value AS BIGINT)), 0) AS BIGINT) AS total
FROM tallies WHERE key IS NOT NULL GROUP BY key
"""

# Each record once: deliveries sharing an emit_id are copies of one row.
TALLY_SUM_EXACTLY_ONCE_SQL = r"""
SELECT key, CAST(coalesce(sum(CAST(value AS BIGINT)), 0) AS BIGINT) AS total
FROM (SELECT DISTINCT emit_id, key, value FROM tallies)
WHERE key IS NOT NULL GROUP BY key
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "text_lines"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: ``(word, cnt)`` over every line of ``text_lines``."""
    return counts.word_count(_lines(spark, tables_dir).select("line"))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_id, byte_offset, pos, word)``: every token occurrence of every line."""
    return tokenize(_lines(spark, tables_dir), keep=("file_id", "byte_offset"))


def token_pairs_of_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, one)`` for every token occurrence, ready for summing by key."""
    return token_pairs(_lines(spark, tables_dir).select("line"))


def distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word)``: every distinct token of ``text_lines`` once."""
    return counts.distinct_tokens(_lines(spark, tables_dir).select("line"))


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line, cnt)``: every distinct line once, with how often it occurs."""
    return counts.dedup_lines(_lines(spark, tables_dir).select("line"))


def dedup_then_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, cnt)`` over the distinct lines, each counted once."""
    return counts.dedup_then_word_count(_lines(spark, tables_dir).select("line"))


def sorted_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts in ascending order of the word's unsigned UTF-8 bytes."""
    return counts.sorted_by_key(word_count(spark, tables_dir))


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, total)``: the 64-bit sum of ``tallies.value`` per exact key."""
    tallies = read_table(spark, tables_dir, "tallies").select("key", "value")
    return counts.sum_by_key(tallies)


def tally_sum_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, total)`` with every map output record counted once.

    A record delivered twice (the same ``emit_id``) would otherwise be summed
    twice; this is the total the emitting jobs meant.
    """
    tallies = read_table(spark, tables_dir, "tallies").select("emit_id", "key", "value")
    return counts.sum_by_key_once(tallies, "emit_id")


# Jobs that write folders: each runs the job into a fresh folder under the
# session's shared folder and returns the rows read back from it.

SHARDED_FILES = 4
ROUNDTRIP_FILES = 4

WORD_COUNT_SHARDED_JOB_SQL = WORD_COUNT_SQL
KV_SINK_ROUNDTRIP_SQL = WORD_COUNT_SQL
TALLY_SUM_JOB_SQL = SUM_BY_KEY_SQL


def word_count_sharded_job(spark: SparkSession, tables_dir: str, num_files: int = SHARDED_FILES) -> DataFrame:
    """Word count of all of ``text_lines`` written as ``num_files`` sorted shards, read back."""
    out = new_scratch_dir(spark, "word-count-sharded")
    jobs.word_count_sharded_job(_lines(spark, tables_dir), out, num_files)
    return read_kv_text(spark, out, "word", "cnt")


def tally_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum ``tallies`` by key into one sorted ``key<TAB>total`` file, read back."""
    out = new_scratch_dir(spark, "tally-sum")
    jobs.tally_sum_job(read_table(spark, tables_dir, "tallies"), out)
    return read_kv_text(spark, out, "key", "total")


def kv_sink_roundtrip(spark: SparkSession, tables_dir: str, num_files: int = ROUNDTRIP_FILES) -> DataFrame:
    """Word counts written as ``word<TAB>cnt`` files and read back unchanged."""
    out = new_scratch_dir(spark, "kv-roundtrip")
    write_kv_text(word_count(spark, tables_dir), out, "word", "cnt", num_files)
    return read_kv_text(spark, out, "word", "cnt")


WORD_INDEX_SQL = r"""
SELECT word, file_id, count(*) AS cnt, min(byte_offset) AS first_offset, count(*) OVER (PARTITION BY word) AS files
FROM (SELECT file_id, byte_offset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM (SELECT DISTINCT file_id, byte_offset, line FROM text_lines))
GROUP BY word, file_id
"""


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word the files that hold it, how often and where first; stored as an index and read back."""
    index = write_word_index(_lines(spark, tables_dir), new_scratch_dir(spark, "word-index"))
    return spark.read.parquet(index)


def lenient_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_id, text)``: every stored file's bytes decoded leniently as UTF-8."""
    return decode_blobs(read_table(spark, tables_dir, "file_blobs"), read_table(spark, tables_dir, "text_files"))


# Audits of earlier runs' outputs.

# Distinct part-file lines with the line-validity rule applied.
_PART_LINES_CTE = r"""
WITH d AS (SELECT DISTINCT run_id, part_name, line_no, line FROM count_parts),
c AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS clean
  FROM d
),
s AS (
  SELECT *, string_split(clean, chr(9))[-1] AS tail, position(chr(9) IN clean) > 0 AS has_tab FROM c
),
v AS (
  SELECT run_id, part_name, line_no, line,
         CASE WHEN has_tab THEN substring(clean, 1, length(clean) - length(tail) - 1) END AS word,
         CASE WHEN regexp_full_match(tail, '-?[0-9]+') THEN TRY_CAST(tail AS BIGINT) END AS count,
         CASE WHEN clean = '' THEN 'empty'
              WHEN NOT has_tab THEN 'no_tab'
              WHEN substring(clean, 1, length(clean) - length(tail) - 1) = '' THEN 'empty_word'
              WHEN NOT regexp_full_match(tail, '-?[0-9]+') OR TRY_CAST(tail AS BIGINT) IS NULL THEN 'bad_count'
         END AS reason
  FROM s
)
"""

VALIDATE_COUNT_FILES_SQL = _PART_LINES_CTE + r"""
SELECT run_id, part_name, line_no, line, reason FROM v WHERE reason IS NOT NULL
"""

MERGE_COUNT_FILES_SQL = _PART_LINES_CTE + r"""
SELECT word, CAST(sum(count) AS BIGINT) AS cnt, CAST(count(DISTINCT run_id) AS BIGINT) AS runs
FROM v
WHERE reason IS NULL
  AND position('_temporary' IN part_name) = 0
  AND run_id IN (SELECT run_id FROM runs WHERE status = 'SUCCEEDED')
GROUP BY word
"""

VALIDATE_RUN_OUTPUTS_SQL = _PART_LINES_CTE + r"""
, ordered AS (
  SELECT run_id, part_name,
         bool_and(prev IS NULL OR encode(prev) < encode(word)) AS ok
  FROM (SELECT run_id, part_name, word,
               lag(word) OVER (PARTITION BY run_id, part_name ORDER BY line_no) AS prev
        FROM v WHERE reason IS NULL)
  GROUP BY run_id, part_name
), per_run AS (
  SELECT run_id,
         bool_or(position('_temporary' IN part_name) = 0) AS committed,
         count(DISTINCT part_name) AS parts,
         count(*) AS lines,
         count(reason) AS bad_lines
  FROM v GROUP BY run_id
), uniq AS (
  SELECT run_id, max(n) <= 1 AS unique_words
  FROM (SELECT run_id, word, count(*) AS n FROM v WHERE reason IS NULL GROUP BY run_id, word)
  GROUP BY run_id
)
SELECT r.run_id, r.status,
       coalesce(p.committed, false) AS committed,
       CAST(coalesce(p.parts, 0) AS BIGINT) AS parts,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(p.bad_lines, 0) AS BIGINT) AS bad_lines,
       coalesce((SELECT bool_and(ok) FROM ordered o WHERE o.run_id = r.run_id), true) AS sorted,
       coalesce(u.unique_words, true) AS unique_words
FROM runs r
LEFT JOIN per_run p ON p.run_id = r.run_id
LEFT JOIN uniq u ON u.run_id = r.run_id
WHERE r.status <> 'RUNNING'
"""

# Successful runs' expected counts from their inputs, as CTEs ending in ``recount``.
_RECOUNT_CTES = r"""
entries AS (
  SELECT run_id, rtrim(regexp_replace(p, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', ''), '/') AS p
  FROM (SELECT run_id, unnest(input_paths) AS p FROM runs WHERE status = 'SUCCEEDED')
), e AS (
  SELECT run_id,
         CASE WHEN regexp_matches(p, '^(.*)/\*([^/*]*)$') THEN regexp_extract(p, '^(.*)/\*([^/*]*)$', 1) ELSE p END AS folder,
         CASE WHEN regexp_matches(p, '^(.*)/\*([^/*]*)$') THEN regexp_extract(p, '^(.*)/\*([^/*]*)$', 2) ELSE '' END AS sfx
  FROM entries
), f AS (
  SELECT file_id, name,
         regexp_extract(regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', ''), '^(.*)/[^/]*$', 1) AS parent
  FROM text_files
  WHERE NOT is_dir AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
), reads AS (
  SELECT e.run_id, f.file_id FROM e JOIN f ON f.parent = e.folder AND suffix(f.name, e.sfx)
), recount AS (
  SELECT r.run_id, t.word, CAST(count(*) AS BIGINT) AS cnt
  FROM reads r
  JOIN (SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines) t
    ON t.file_id = r.file_id
  GROUP BY r.run_id, t.word
)
"""

RECOUNT_RUNS_SQL = "WITH " + _RECOUNT_CTES + r"""
SELECT run_id, word, cnt FROM recount
"""


def merge_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the committed outputs of successful runs; the merged rows as written.

    The job writes ``word<TAB>cnt`` counts, the merged rows with ``runs`` and
    the quarantined lines to a fresh folder under the shared folder; the
    merged rows are read back from it rather than computed a second time.
    """
    runs = read_table(spark, tables_dir, "runs")
    parts = read_table(spark, tables_dir, "count_parts")
    out = jobs.merge_count_files_job(runs, parts, new_scratch_dir(spark, "merged-counts"))
    return spark.read.parquet(f"{out}/merged").select("word", "cnt", "runs")


RUN_COUNT_DRIFT_SQL = _PART_LINES_CTE + ", " + _RECOUNT_CTES + r"""
, recorded AS (
  SELECT run_id, word, CAST(sum(count) AS BIGINT) AS recorded
  FROM v
  WHERE reason IS NULL
    AND position('_temporary' IN part_name) = 0
    AND run_id IN (SELECT run_id FROM runs WHERE status = 'SUCCEEDED')
  GROUP BY run_id, word
)
SELECT coalesce(a.run_id, b.run_id) AS run_id, coalesce(a.word, b.word) AS word,
       a.recorded, b.cnt AS recounted
FROM recorded a FULL OUTER JOIN recount b ON a.run_id = b.run_id AND a.word = b.word
WHERE a.recorded IS DISTINCT FROM b.cnt
"""


# User-function operators, each shown with a function whose result is known.

CUSTOM_FLAT_MAP_SQL = r"""
SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines
"""

CUSTOM_REDUCE_SQL = SUM_BY_KEY_SQL

CUSTOM_COMBINE_SQL = r"""
SELECT key, CAST(sum(CAST(value AS BIGINT)) AS BIGINT) AS total
FROM tallies WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

_TOKEN_RE = re.compile(TOKEN_PATTERN)


def tokens_of_row(file_id, line):
    """A flat-map function: ``(file_id, token)`` for each token of ``line`` in order."""
    if line is None:
        return
    for word in _TOKEN_RE.findall(line):
        yield file_id, word


def sum_of_values(key, value_batches):
    """A reduce function: one ``(key, 64-bit sum of non-null values)`` row, 0 if none."""
    total = 0
    for values in value_batches:
        total += int(values.dropna().astype("int64").sum())
    yield key, total


def custom_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_id, word)`` rows emitted by a tokenizing user function for every line."""
    lines = _lines(spark, tables_dir)
    return custom.flat_map(lines, tokens_of_row, "file_id bigint, word string", ["file_id", "line"])


def custom_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, total)`` from a user function that sees each key with all its values."""
    tallies = read_table(spark, tables_dir, "tallies")
    return custom.reduce_groups(tallies, "key", "value", sum_of_values, "key string, total bigint")


def custom_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, total)`` from 64-bit addition used as a combinable user aggregate."""
    tallies = read_table(spark, tables_dir, "tallies")
    return custom.combine_by_key(tallies, "key", "value", np.add, "bigint", "total")
