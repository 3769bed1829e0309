"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every document.

Each source has a tree over its documents, and one more tree joins the
sources' tops into the root.  Every 16 consecutive nodes are hashed into one,
until one is left.  Only every third level is stored.  To extract proofs, each
aligned subtree between two stored levels is dealt to one task, which hashes
the missing nodes again from the stored ones below, hands every node its
siblings and forgets the rest.  A subtree has at most 4096 stored nodes,
however many documents there are.

Documents are numbered by a range sort, so no source passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from wordmill.llm.common import numbered, saved, with_groups
from wordmill.sinks import fs

BITS = 4  # of a node's number that tell it from its siblings: 16 nodes a parent
STEP = 3  # levels from one stored level to the next
PROOF = "array<struct<left:string,right:string>>"


def leaf(*fields: Column) -> Column:
    """Digest of a row: each field's length in bytes and value, or ``-`` for null."""
    values = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def folded(start: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(proof, start, lambda node, level: F.sha2(F.concat(level.left, node, level.right), 256))


def _shift(number: Column | str, levels: int) -> Column:
    return F.shiftright(number, BITS * levels)


def _regenerated(nodes: DataFrame) -> DataFrame:
    """Stored ``nodes`` with the top of their ``subtree`` and the siblings on the way there.

    ``nodes`` has ``tree``, ``place`` (0-based), ``size`` (nodes of that tree
    on this level) and ``node``.
    """
    nodes = nodes.withColumn("subtree", _shift("place", STEP)).repartition("tree", "subtree").withColumn("top", F.col("node"))
    for level in range(STEP):
        # One row speaks for each node of this level: the first below it.
        speaks = F.col("place") % (1 << BITS * level) == 0
        run = Window.partitionBy("tree", "subtree", _shift("place", level + 1)).orderBy("place").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)
        own = (_shift("place", level) % (1 << BITS)).cast("int")
        several = F.col("size") > 1 << BITS * level  # a node alone on its level is the tree's top
        nodes = nodes.withColumn("run", F.collect_list(F.when(speaks, F.col("top"))).over(run))
        sides = F.struct(F.array_join(F.slice("run", 1, own), "").alias("left"),
                         F.array_join(F.slice("run", own + 2, 1 << BITS), "").alias("right"))
        nodes = nodes.withColumns({
            f"level{level}": F.when(several, sides),
            "top": F.when(several, F.sha2(F.array_join("run", ""), 256)).otherwise(F.col("top")),
        }).drop("run")
    levels = [f"level{level}" for level in range(STEP)]
    return nodes.withColumn("siblings", F.array_compact(F.array(*levels))).drop(*levels)


def _write_levels(nodes: DataFrame, folder: str) -> DataFrame:
    """Store every third level above ``nodes``, these first; returns the last, with each tree's top."""
    spark, level = nodes.sparkSession, 0
    while True:
        nodes.write.parquet(f"{folder}/level={level}")
        nodes = spark.read.parquet(f"{folder}/level={level}")
        if not (nodes.agg(F.max("size")).first()[0] or 0) > 1:
            return nodes
        level += STEP
        nodes = _regenerated(nodes).where(F.col("place") % (1 << BITS * STEP) == 0).select(
            "tree", F.col("subtree").alias("place"), F.ceil(F.col("size") / (1 << BITS * STEP)).alias("size"),
            F.col("top").alias("node"))


def write(leaves: DataFrame, folder: str, id_col: str = "doc_id", source_col: str = "source", leaf_col: str = "leaf") -> None:
    """Store the manifest of ``leaves`` in the new folder ``folder``.

    Documents ascend by id within their source, those with equal ids by leaf;
    null ids and the null source come first.  Further columns of ``leaves``
    are stored beside the leaf and come back with the proofs.  An empty table
    has no root.
    """
    if fs.exists(leaves.sparkSession, folder):
        raise fs.OutputExistsError(folder)
    # Sorts the null source before all others, also before the empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    rows = saved(leaves.select(tree.alias("tree"), F.col(leaf_col).alias("node"), F.struct("*").alias("row")), "leaves")
    placed = numbered(rows, F.col("tree"), F.col(f"row.{id_col}"), F.col("node"), name="at")
    sources = saved(placed.groupBy("tree").agg(F.min("at").alias("start"), F.count("*").alias("group_size")), "sources")
    nodes = with_groups(placed, sources, "tree", rows.count()).select(
        "tree", (F.col("at") - F.col("start")).alias("place"), F.col("group_size").alias("size"), "node", "row")
    tops = _write_levels(nodes, f"{folder}/documents").select(F.col("tree").alias("of"), "node")
    sources = numbered(tops, F.col("of"), name="place").withColumn("tree", F.lit("")).withColumn("size", F.lit(tops.count()))
    _write_levels(sources, f"{folder}/sources")


def _descended(spark: SparkSession, folder: str, above: DataFrame | None = None) -> DataFrame:
    """The nodes of the lowest stored level with ``tree_top`` and ``proof``.

    ``above`` has what is known of each tree's top: ``tree``, ``proof`` and
    further columns that its nodes inherit.
    """
    levels = sorted((int(name.split("=")[1]) for name in fs.list_names(spark, folder) if name.startswith("level=")), reverse=True)
    known = spark.read.parquet(f"{folder}/level={levels[0]}").withColumn("tree_top", F.col("node"))
    known = known.withColumn("proof", F.array().cast(PROOF)) if above is None else known.join(above, "tree")
    inherited = ["tree_top", "proof", *([] if above is None else [c for c in above.columns if c not in ("tree", "proof")])]
    for level in levels[1:]:
        upper = known.select("tree", F.col("place").alias("subtree"), *inherited)
        known = _regenerated(spark.read.parquet(f"{folder}/level={level}")).join(upper, ["tree", "subtree"]).withColumn(
            "proof", F.concat("siblings", "proof"))
    return known


def proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows with ``subroot``, ``root`` and ``proof``, from a manifest's folder.

    ``proof`` lists, level by level from the document up to the root, the
    joined digests of the siblings to the left and to the right.
    """
    sources = _descended(spark, f"{folder}/sources").select(F.col("of").alias("tree"), F.col("tree_top").alias("root"), "proof")
    return _descended(spark, f"{folder}/documents", sources).select("row.*", F.col("tree_top").alias("subroot"), "root", "proof")
