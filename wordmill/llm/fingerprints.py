"""Document fingerprints that tell two versions apart: invertible Bloom lookup sketches.

A text's paragraphs are hashed into cells; a cell holds the exclusive-or of its
digests.  Subtracting the cells of two versions cancels every paragraph they
share.  A cell left with a single digest gives it away, which takes it out of
its other cells, and so on until all differing digests are recovered.  When
more paragraphs differ than the cells can separate, larger sketches are tried.

All of this is column expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

# A paragraph is a line.  Lines of more than this many words are cut into parts
# of about as many, so that texts without line breaks can be compared as well.
WORDS = 16
CHECK = (1 << 24) - 1  # low bits of a digest that confirm the rest
PLACES = (24, 28, 32)  # where a digest holds its three choices among 16 cells each
GROUP = 36  # where it holds its group of cells
PEELS = 12  # passes over a group's cells
# Differing digests a group of cells separates with ease.
PER_GROUP = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _checked(digest: Column) -> Column:
    """The digest's own bits with their check bits."""
    own = digest.bitwiseAND(~CHECK)
    return own.bitwiseOR(F.xxhash64(own).bitwiseAND(CHECK))


def _parts(line: Column) -> Column:
    """The line, or parts of a long one that end where a hash of two neighbouring words says so.

    The cuts depend on nothing else, so an inserted word changes only the parts around it.
    """
    def cut(words: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(1), F.size(words)), lambda end: (end == F.size(words)) | (
            F.xxhash64(F.get(words, end - 2), F.get(words, end - 1)).bitwiseAND(WORDS - 1) == 0))
        return _let(ends, lambda ends: F.transform(ends, lambda end, i: _let(
            F.coalesce(F.get(ends, i - 1), F.lit(0)),
            lambda start: F.array_join(F.slice(words, start + 1, end - start), ""))))

    words = F.regexp_extract_all(line, F.lit(r"\S++\s*+"), 0)
    return _let(words, lambda words: F.when(F.size(words) <= WORDS, F.array(line)).otherwise(cut(words)))


def digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs; none for null, empty or blank text."""
    lines = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S[^\n]*+"), 0)
    parts = F.flatten(F.transform(lines, _parts))
    return F.array_distinct(F.transform(parts, lambda part: _let(F.xxhash64(part), _checked)))


def _cells(keys: Column) -> Column:
    """The exclusive-or of the keys that choose each cell: 16 cells for each of the three choices.

    Keys are dealt by the upper half of their slot, then by the lower.
    """
    def dealt(keys: Column, place: int, body: Callable[[Column], Column]) -> Column:
        patterns = F.lit([i << place for i in range(4)])
        return F.transform(patterns, lambda slot: body(
            F.filter(keys, lambda key: key.bitwiseAND(3 << place) == slot)))

    def choice(place: int) -> Column:
        return F.flatten(dealt(keys, place + 2, lambda some: _let(some, lambda some: dealt(
            some, place, lambda own: F.aggregate(own, F.lit(0).cast("long"), lambda held, key: held.bitwiseXOR(key))))))

    return F.concat(*(choice(place) for place in PLACES))


def _subtracted(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))


def _peeled(cells: Column) -> Column:
    """The digests that a group of subtracted cells gives away; null if some stay hidden."""
    def peel(state: Column, _: Column) -> Column:
        alone = F.array_distinct(F.filter(state["cells"], lambda cell: (cell != 0) & (cell == _checked(cell))))
        step = _let(alone, lambda keys: F.when(F.size(keys) == 0, F.struct(
            state["cells"].alias("cells"), state["found"].alias("found"), F.lit(True).alias("over"))).otherwise(F.struct(
                _subtracted(state["cells"], _cells(keys)).alias("cells"), F.concat(state["found"], keys).alias("found"),
                F.lit(False).alias("over"))))
        return F.when(state["over"], state).otherwise(step)

    start = F.struct(cells.alias("cells"), F.array().cast("array<long>").alias("found"), F.lit(False).alias("over"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PEELS)), start, peel,
        lambda end: F.when(~F.exists(end["cells"], lambda cell: cell != 0), end["found"]))


def sketch(text: Column) -> Column:
    """``keys``, the digests of a text's paragraphs, and ``cells``, their smallest sketch."""
    return _let(digests(text), lambda keys: F.struct(keys.alias("keys"), _cells(keys).alias("cells")))


def recovered(left: Column, right: Column) -> Column:
    """The digests that only one of two sketched texts has, recovered by peeling.

    When the smallest sketches fail, the keys are dealt into groups of cells,
    and into more than twice as many after each further failure.  Null if
    even the largest fail, which takes two keys that differ in few bits.
    Pass columns that hold sketches: Spark's analyzer refuses expressions as
    deeply nested as this one with :func:`sketch` inside.
    """
    def attempt(pair: Column, groups: Column) -> Column:
        # Dealt into about as many parts as each part has groups, then into these,
        # so that a long text's keys are not read once for every group.
        width = F.ceil(F.sqrt(groups)).cast("int")

        def group_of(key: Column) -> Column:
            return F.shiftrightunsigned(key, GROUP) % groups

        def part_of(side: str, part: Column) -> Column:
            return F.filter(pair[side]["keys"], lambda key: (group_of(key) / width).cast("int") == part).alias(side)

        def groups_in(part: Column) -> Column:
            return F.sequence(part * width, F.least((part + 1) * width, groups) - 1)

        def own(keys: Column, group: Column) -> Column:
            return _let(F.filter(keys, lambda key: group_of(key) == group), _cells)

        parts = F.sequence(F.lit(0), ((groups - 1) / width).cast("int"))
        # Null as soon as one group fails.
        return F.flatten(F.flatten(F.transform(parts, lambda part: _let(
            F.struct(part_of("left", part), part_of("right", part)), lambda keys: F.transform(
                groups_in(part), lambda group: _let(
                    _subtracted(own(keys["left"], group), own(keys["right"], group)), _peeled))))))

    def solve(pair: Column) -> Column:
        enough = F.floor((F.size(pair["left"]["keys"]) + F.size(pair["right"]["keys"])) / PER_GROUP).cast("int")
        sizes = F.array(*(enough * 2 ** i + 2 ** (i + 1) - 1 for i in range(8)))
        first = _let(_subtracted(pair["left"]["cells"], pair["right"]["cells"]), _peeled)
        return F.aggregate(sizes, first, lambda found, groups: F.coalesce(found, attempt(pair, groups)))

    return _let(F.struct(left.alias("left"), right.alias("right")), solve)


def differing(left: Column, right: Column) -> Column:
    """Number of digests that only one of two sketched texts has; see :func:`recovered`."""
    return F.array_size(recovered(left, right))


def likeness(left: Column, right: Column) -> Column:
    """Shared digests over all digests of two sketched texts, 0 to 1; two empty texts are alike."""
    both = F.size(left["keys"]) + F.size(right["keys"])
    return _let(differing(left, right), lambda n: F.when(both == 0, 1.0).otherwise((both - n) / (both + n)))


def fingerprint(mark: Column) -> Column:
    """The smallest sketch as text: the number of digests and each cell in hexadecimal."""
    cells = F.transform(mark["cells"], lambda cell: F.lpad(F.hex(cell), 16, "0"))
    return F.concat_ws("", F.lpad(F.hex(F.size(mark["keys"])), 8, "0"), cells)


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the next row in descending id order; the first follows the last.

    Ids are cut into ranges at quantiles, and each range is one window.  The
    largest row of a range, which follows the smallest of the range above,
    visits that range as a guest, so every row moves once.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    cuts = docs.agg(
        F.percentile_approx(key, [i / ranges for i in range(1, ranges + 1)], 10 * ranges), F.max(key)).first()
    ends = sorted({*(cuts[0] or []), *([] if cuts[1] is None else [cuts[1]])}) or [0]

    # The number of ends below the key, by halving.
    steps = [1 << i for i in reversed(range(len(ends).bit_length()))]
    placed = docs.withColumn("_key", key).withColumn("_range", F.aggregate(
        F.lit(steps), F.lit(0), lambda at, step: F.when(
            (at + step <= len(ends)) & (F.get(F.lit(ends), at + step - 1) < F.col("_key")), at + step).otherwise(at)))
    at = F.col("_range")
    last = F.get(F.lit(ends), at) == F.col("_key")
    own, guest = F.struct(at.alias("range"), F.lit(False).alias("guest")), F.struct(
        ((at + 1) % len(ends)).alias("range"), F.lit(True).alias("guest"))
    dealt = placed.withColumn("_place", F.explode(F.when(last, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", F.desc("_key"), *(F.xxhash64(c) for c in columns[:1]))
    return dealt.select(
        *docs.columns, F.col("_place.guest").alias("_guest"),
        *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where("not _guest").drop("_guest")


def edited_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version of it, with their likeness.

    In the edited version the last half of the code points (rounded down)
    gives way to as many from the start of the next document, in descending
    order of the id; the first document follows the last.  Null texts count as
    empty.  Equal texts get equal fingerprints.  Rows with equal ids follow
    each other by a hash of their text; null ids come last.  Other columns are
    ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("mark", sketch(F.col("text"))), "id", ["text", "mark"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    versions = pairs.select("id", size.cast("long").alias("n_chars"), edited.alias("edited"), "mark", "next_mark")
    marked = versions.select("id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "mark", "next_mark",
                             sketch(F.col("edited")).alias("edited_mark"))
    return marked.select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256",
        fingerprint(F.col("mark")).alias("fingerprint"), fingerprint(F.col("edited_mark")).alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))
