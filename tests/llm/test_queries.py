"""The corpus queries and pipeline stages over small made-up tables, and over the same tables without rows."""

from __future__ import annotations

import random
import zlib

import pytest

import corpus_pipeline
from fleetlens.llm import queries

GOOD = "river stone garden window letter morning quiet market harbour bridge lantern orchard".split()
RUDE = "zorg blat fnark grumph".split()                 # made-up words that mark toxic texts here


def made_up_documents():
    rng = random.Random(12)
    text = lambda words, n: " ".join(rng.choice(words) + str(rng.randrange(30)) * (rng.random() < 0.5) for _ in range(n))
    rows, labels = [], []
    for i in range(240):
        toxic, poor = i % 6 == 0, i % 4 == 1
        body = text(GOOD, 60) + (" " + " ".join(rng.choices(RUDE, k=12)) if toxic else "")
        rows.append((i, "buy cheap now $ # " * 15 if poor and not toxic else body))
        if i % 10:
            labels.append((i, int(not poor and not toxic), int(toxic)))
    kept = next(t for i, t in rows if i == 2)
    rows += [(1000, kept), (1001, kept + " end"), (1002, None), (1003, ""), (1004, " \n\t"), (1005, "one")]
    rows += [rows[3], (1006, None)]                      # a repeated row
    labels += [(1002, None, None), (5_000, 1, 0), (None, 1, 1)]
    return rows, labels


@pytest.fixture(scope="module", params=["rows", "empty"])
def tables(request, spark, tmp_path_factory):
    """A folder of tables, and the documents in it; score, entry and label clash with names used inside."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows, labels = made_up_documents()
    pages = [(1, "http://a.example.org/x/2.html", "<article><p>One two, three.</p></article>"), (2, None, None), (3, "", "")]
    vectors = [(i, [float(i % 7), float(i % 5), 1.0]) for i in range(300)] + [(400, None), (500, []), (600, [0.0] * 3)]
    made = {"documents": ([(i, t, "en", "web", "x", "y", None) for i, t in rows],
                          "doc_id long, text string, lang string, source string, score string, entry string, label int"),
            "labels": (labels, "doc_id long, quality int, toxic int"),
            "pages": (pages, "page_id long, url string, html string"),
            "embeddings": (vectors, "vec_id long, embedding array<float>")}
    for name, (data, schema) in made.items():
        frame = spark.createDataFrame(data if request.param == "rows" else [], schema)
        frame.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return folder, rows if request.param == "rows" else []


def fold(i, folds):
    return zlib.crc32(str(i).encode()) % folds


@pytest.mark.parametrize("query,folds,held_out,least", [
    (queries.document_quality, 4, 2, 0.7), (queries.document_toxicity, 5, 0, 0.5)])
def test_classifiers_score_every_document(spark, tables, query, folds, held_out, least):
    folder, rows = tables
    found = query(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in rows)
    for r in found:
        assert r.held_out == (fold(r.doc_id, folds) == held_out)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)
    if rows and query is queries.document_toxicity:
        unseen = [r for r in found if r.held_out and r.doc_id < 240]
        assert unseen and all(r.predicted == (r.doc_id % 6 == 0) for r in unseen)


def test_other_queries_return_every_row(spark, tables):
    folder, rows = tables
    ids = sorted(i for i, _ in rows)
    for query in (queries.near_duplicate_groups, queries.document_shards, queries.document_tokens,
                  queries.document_rules, queries.fingerprint_groups):
        assert sorted(r.doc_id for r in query(spark, folder).select("doc_id").collect()) == ids, query.__name__
    pages = [1, 2, 3] if rows else []
    assert sorted((r.page_id, r.text, r.n_chars) for r in queries.page_texts(spark, folder).collect()) == [
        (i, "One two, three." * (i == 1), 15 * (i == 1)) for i in pages]
    assert sorted(r.page_id for r in queries.page_verdicts(spark, folder).collect()) == pages
    near = queries.nearest_vectors(spark, folder).collect()
    assert {r.query_id for r in near} == ({0, 100, 200} if rows else set())
    assert len(near) == 10 * len({r.query_id for r in near})


def test_every_stage_keeps_clean_documents(spark, tables):
    folder, rows = tables
    docs = queries.table(spark, folder, "documents")
    clean = {i for i, _ in rows if i < 240 and i % 6 and i % 4 != 1}
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        left[name] = {r.doc_id for r in result.select("doc_id").collect()}
    toxic = {i for i, _ in rows if i < 240 and i % 6 == 0}
    assert clean <= left["toxicity"] and not toxic & left["toxicity"]
    assert clean <= left["quality rules"] and not {1002, 1003, 1004, 1005} & left["quality rules"]
    assert clean <= left["n-gram Jaccard join"] and not {1000, 1001} & left["n-gram Jaccard join"]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == clean & set.intersection(*left.values())
