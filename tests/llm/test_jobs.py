"""Digests and flags that the jobs return for whole tables, against plain versions."""

import os
import zlib

import pytest

from tablework.llm import jobs
from tests.llm import plain


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return dict(map(tuple, spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()))


def test_benchmark_contamination(spark, tables, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    want = {i: (n, hit, len(found), plain.digest(",".join(sorted(map(str, found)))), bad) for i, (n, hit, found, bad) in plain.overlap(texts.items(), items).items()}
    got = jobs.benchmark_contamination(spark, tables).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_document_secrets(spark, tables, texts):
    rows = jobs.document_secrets(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain.base_secrets(texts[r.doc_id])
        places = [f"{kind}:{start}:{end}" for start, kind, end in base]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(kind == k for _, kind, _ in base) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == plain.digest(",".join(places)) and set(places) <= set(r.spans.split(",")) | {""}


def test_held_out_documents(spark, tables, texts):
    got = {r.doc_id: r.held_out for r in jobs.document_scores(spark, tables).select("doc_id", "held_out").collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
