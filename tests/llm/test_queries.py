"""The operators' queries over small made-up tables: digests, scaling and which documents are kept apart."""

import hashlib
import math
import random
import zlib

import pytest

from shelfspark.llm import queries as Q

PASSAGE = " ".join(f"p{i}" for i in range(25))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(8)
    # Made-up addresses and numbers; two documents share a passage.
    texts = ["mail jo@example.com or +1 555 010 9999", f"start {PASSAGE}", f"{PASSAGE} end", None, "", "at 10.0.0.1, é jo@mail.example.org"]
    texts += [" ".join(rng.choices(["good", "plain", "words", "zorblat"][: 3 + i % 2], k=30)) for i in range(60)]
    documents = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    labels = [(i, int(i % 2 == 0), i % 2) for i in range(6, 66)]
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(5)]) for i in range(101)] + [(101, None), (102, [math.nan] * 5)]
    for name, rows, schema in (("documents", documents, "doc_id long, text string, source string"),
                               ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("embeddings", vectors, "vec_id long, embedding array<float>")):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root, dict((i, t) for i, t, _ in documents)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_largest_products_of_scaled_vectors(spark, folder):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder[0]}/embeddings.parquet").collect()}
    scaled = {i: [math.floor(256 * x) for x in v] for i, v in rows.items() if v and not math.isnan(v[0])}
    want = set()
    for q in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v, strict=True)), i) for i, v in scaled.items() if i != q)
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    got = Q.top_inner_products(spark, folder[0])
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got.collect()} == want


def test_digest_of_kept_words(spark, folder):
    got = {r.doc_id: r for r in Q.documents_without_repeats(spark, folder[0]).collect()}
    assert (got[2].n_words, got[2].n_removed, got[2].kept_sha256) == (26, 25, sha("end"))
    assert (got[1].n_removed, got[1].kept_sha256) == (0, sha(f"start {PASSAGE}")) and got[3].kept_sha256 == sha("")


def test_places_of_personal_data(spark, folder):
    got = {r.doc_id: r for r in Q.document_personal_data(spark, folder[0]).collect()}
    spans = {0: "email:5:19,phone:23:38", 5: "ip:3:11,email:15:34", 3: ""}
    assert {i: got[i].spans for i in spans} == spans
    assert {i: got[i].base_sha256 for i in spans} == {i: sha(s) for i, s in spans.items()}
    assert (got[0].n_email, got[0].n_ip, got[0].n_card, got[0].n_phone) == (1, 0, 0, 1)


@pytest.mark.parametrize("query, parts, apart, least", [(Q.document_quality, 5, 0, 0.3), (Q.document_toxicity, 3, 1, 0.7)])
def test_documents_kept_apart(spark, folder, query, parts, apart, least):
    got = {r.doc_id: r for r in query(spark, folder[0]).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % parts == apart for i in folder[1]}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= least) for r in got.values())
