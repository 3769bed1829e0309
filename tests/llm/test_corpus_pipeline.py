"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, syllables: str, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, "the ing er th wh ou"), "en", "a", 1) for i in range(30)]
    rows += [(i, prose(i, "ung sch ei ge zu ß"), "de" if i % 2 else None, "b", 1) for i in range(30, 60)]
    rows += [(100, rows[7][1] + " end", "en", "a", 1), (101, None, "en", "a", None), (102, "12 34", None, None, 5),
             (103, rows[9][1] + ' password: "hx72kq0pwz81"', "en", "c", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_language_stage_sets_the_language_and_drops_the_rest(spark, docs):
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept.keys() == {*range(60), 100, 103} and all(lang == ("de" if 30 <= i < 60 else "en") for i, lang in kept.items())
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "", ["de"]).collect()} == {*range(30, 60)}


def test_one_near_duplicate_stays(spark, docs):
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(60), 101, 102}


def test_secrets_are_masked_and_lengths_follow(spark, docs):
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r for r in corpus_pipeline.without_secrets(spark, docs, "").collect()}
    assert after.keys() == before.keys() and "hx72" not in after[103].text
    assert all(after[i].text == text for i, text in before.items() if i != 103)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in after.values())


def test_sources_are_mixed_without_moving_documents_by_source(spark, docs):
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(" not in plan


def test_packed_pieces_cover_every_document(spark, docs):
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    held = {}
    for piece in pieces:
        held[piece.doc_id] = held.get(piece.doc_id, 0) + piece.length
    assert held == {p.doc_id: p.doc_tokens for p in pieces} and held.keys() == {r.doc_id for r in docs.collect()}
    assert max(p.offset + p.length for p in pieces) <= 1024
