"""Ready-made runs of the training-data operators over the tables of a folder."""

from __future__ import annotations

import secrets
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wordmill.llm import (exact_duplicates, fingerprints, language, lexical_search, main_text, manifest, mixing,
                          near_duplicates, neighbours, packing, pseudonyms, secret_scan, url_filter)
from wordmill.session import new_scratch_dir, read_table, shared_dir
from wordmill.sinks import fs

PSEUDONYM_KEY = "spark.wordmill.pseudonymKey"  # session setting


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the session's setting, else one drawn at random and kept in the shared folder.

    Pseudonyms of runs with the same key stay linked, and can be reversed by
    whoever has it.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None)
    if key:
        return key
    path = f"{shared_dir(spark)}/wordmill/pseudonym-key"
    if not fs.exists(spark, path):
        fs.create_new(spark, path, secrets.token_hex(32))
    return fs.read_small_text(spark, path)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.edited_versions(read_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the target mix takes each document, in words."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates each document is in, and whether it is the one to keep."""
    return near_duplicates.group(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in each document, with a digest of those the fixed patterns find."""
    found = secret_scan.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s.kind != "guess")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every vector whose id is divisible by 20."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = main_text.extract(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced by linked pseudonyms."""
    docs = pseudonyms.pseudonymised(read_table(spark, tables_dir, "documents").select("doc_id", "text"), pseudonym_key(spark))
    return docs.select("doc_id", "text", F.size("pii_kinds").cast("long").alias("n_replaced"), "pii_kinds")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in windows of 1024 tokens, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "continued")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the host and path rules on every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, url_filter.rules_table(spark)).select("page_id", "host", "path", "rule", "verdict")


def learnable(doc_id: Column) -> Column:
    """Documents whose language label may be learnt from; the rest measures accuracy."""
    return F.crc32(F.encode(doc_id.cast("string"), "utf-8")) % 4 != 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    samples = language.language_samples(docs.where(learnable(F.col("doc_id"))))
    judged = language.identify(docs.select("doc_id", "text"), samples)
    held_out = F.coalesce(~learnable(F.col("doc_id")), F.lit(False)).alias("held_out")
    return judged.select("doc_id", held_out, "lang_pred", "score")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks every document against the dataset's manifest, a fifth of them after a change to lower case."""
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    folder = new_scratch_dir(spark, "manifest")
    manifest.write(docs.select(
        "doc_id", "source", manifest.leaf(*fields, F.col("text")).alias("leaf"),
        F.when(changed, manifest.leaf(*fields, lowered)).alias("changed_leaf")), folder)
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level.left, level.right)), "")
    checked = manifest.proofs(spark, folder).withColumn(
        "folded_root", manifest.folded(F.coalesce("changed_leaf", "leaf"), F.col("proof")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))


def exact_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many have the same text but for upper case, and which of them stays."""
    found = exact_duplicates.group(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    folder = new_scratch_dir(spark, "lexical-index")
    lexical_search.write_index(read_table(spark, tables_dir, "documents"), folder)
    return lexical_search.search(spark, folder, read_table(spark, tables_dir, "benchmark"))
