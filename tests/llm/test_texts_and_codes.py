"""Fill-in-the-middle texts, repeated passages and vector codes against plain versions that compare everything with everything."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.llm import repeated_passages as rp
from tablework.llm import vector_codes as vc
from tablework.llm.fill_in_middle import BLOCK_BYTES, Units, fill_in_middle, original_text
from tests.llm import plain


def test_fill_in_middle_matches_plain_version(documents, rows, spark):
    out = fill_in_middle(documents).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    got = {r.id: tuple(r)[1:6] for r in out}
    assert got == {i: plain.fill_in_middle(i, t) for i, t, _ in rows}
    assert {r.id: r.back for r in out} == {i: t or "" for i, t, _ in rows}
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    odd = [(1, "a<P>b"), (None, "<S <S> x"), (2, "<<S<M"), (2, "<<S<M"), (3, "é" * 5000 + "abc" * 4000 + "€ <P")]
    out = fill_in_middle(spark.createDataFrame(odd, "doc_id long, text string")).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in out))) == sorted(str((i, *plain.fill_in_middle(i, t))) for i, t in odd)
    assert sorted(r.back for r in out) == sorted(t for _, t in odd)


def test_every_cut_of_a_text_with_long_units():
    text = "x" * (3 * BLOCK_BYTES) + " é\n" + "ab cd " * 900 + "z" * BLOCK_BYTES
    units = plain.re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    found = Units(np.frombuffer(text.encode(), np.uint8))
    assert found.n == len(units)
    for k in (0, 1, 2, 3, 4, 700, 2000, len(units) - 1, len(units)):
        before = "".join(units[:k])
        assert found.cut(k) == (len(before.encode()), len(before))


@pytest.mark.parametrize(("split", "at_once"), [(2_000, 1 << 20), (3, 1 << 20), (5, 500)])
def test_repeated_passages_match_plain_version(documents, rows, spark, split, at_once, monkeypatch):
    monkeypatch.setattr(rp, "WORDS_PER_SORT", at_once)
    out = {r.id: tuple(r)[1:] for r in rp.without_repeated_passages(documents, split_strings=split).collect()}
    want = dict(zip([i for i, *_ in rows], plain.without_repeats([t for _, t, _ in rows])))
    assert out == want and any(n for _, n, _ in want.values())


def test_repeated_passages_of_odd_rows(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    once, shared = prose(60), prose(35)
    texts = [once, once, None, "", "w " * 90, "w\t" * 34, "a b " * 40, shared, f"{prose(9)}\n\n{shared} {prose(9)}", shared.upper(), prose(36)]
    docs = spark.createDataFrame([(7 if i < 2 else None if i == 2 else i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    got = sorted(tuple(r)[1:] for r in rp.without_repeated_passages(docs).collect())
    assert got == sorted(plain.without_repeats(texts))
    assert rp.without_repeated_passages(docs.limit(0)).count() == 0


def vectors_of(seed, n, size, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (12, size))
    return [(i, [float(np.float32(x)) for x in centres[rng.integers(12)] + rng.normal(0, spread, size)], None if i % 5 == 0 else i % 3) for i in range(n)]


@pytest.mark.parametrize(("entries", "spread"), [(16, 0.3), (40, 0.01), (256, 0.5)])
def test_vector_codes_match_plain_version(spark, entries, spread):
    rows = vectors_of(entries, 220, 16, spread)
    rows += [(300, None, 1), (301, [float("nan")] * 16, 1), (302, [None] + [0.0] * 15, 1), (303, [float("-inf")] + [0.0] * 15, 1), (304, rows[3][1], 2), (305, [0.0] * 16, 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("codes", F.lit("x")).repartition(3)
    codes, books = vc.vector_codes(frame, label_column="label", entries=entries)
    want, want_books = plain.vector_codes([r[:2] for r in rows], entries=entries)
    got = {r.id: r for r in vc.label_errors(codes).collect()}
    assert {i: (list(r.codes), r.error) for i, r in got.items()} == want
    assert books.entries.tolist() == want_books
    of = {i: label for i, _, label in rows}
    assert all(r.label_error == sum(e for i, (_, e) in want.items() if of[i] == of[r.id]) for r in got.values())


def test_bounds_spare_comparisons_and_lose_none():
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-900, 900, (3000, 6)).astype(float), rng.integers(-900, 900, (60, 6)).astype(float)
    lists, _ = vc._from_all(parts, entries, 6)
    for step in (1, 3, 40, 400):
        after = entries + rng.integers(-step, step + 1, entries.shape)
        moved = np.ceil(np.sqrt(((after - entries) ** 2).sum(1)))
        lists, best, read = vc.reassign(parts, after, moved, lists, 5)
        exact = vc.squared_distances(parts, after)
        assert (lists.entry == exact.argmin(1)).all() and (best == exact.min(1)).all()
        listed = np.take_along_axis(exact, lists.others, 1)
        assert (lists.bounds <= np.sqrt(listed)).all() and read.mean() < (1 if step == 1 else 7)
        rest = exact.copy()
        np.put_along_axis(rest, np.column_stack([lists.entry, lists.others]), np.inf, 1)
        assert (lists.outer <= np.sqrt(rest.min(1))).all()
        entries = after


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    codes, books = vc.vector_codes(empty)
    assert codes.count() == 0 and books is None
    codes, books = vc.vector_codes(spark.createDataFrame([(1, [1.0] * 4), (1, [1.0] * 4)], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in codes.select("id", "codes", "error").collect()] == [(1, [0] * 4, 0)] * 2
    with pytest.raises(ValueError, match="equal parts"):
        vc.vector_codes(spark.createDataFrame([(1, [1.0] * 6)], "vec_id long, embedding array<float>"))


def test_values_are_found_by_key():
    from tablework.llm.context_tree import KeyedValues

    top = np.uint64(2**64 - 1)
    keys = np.unique(np.concatenate([np.arange(5_000, dtype=np.uint64) << np.uint64(40), np.arange(3, dtype=np.uint64), [top]]))
    table = KeyedValues(keys, np.arange(len(keys)) + 1.0)
    others = np.setdiff1d(np.arange(20_000, dtype=np.uint64), keys)
    values, known = table.find(np.concatenate([keys[::-1], others, keys]))
    assert values.tolist() == [*range(len(keys), 0, -1), *[0] * len(others), *range(1, len(keys) + 1)]
    assert (known == (values > 0)).all()
    values, known = KeyedValues(keys[:0], np.empty(0)).find(keys)
    assert not known.any() and not values.any()


def test_counts_are_added_up_range_by_range(monkeypatch):
    from tablework.llm import context_tree

    monkeypatch.setattr(context_tree, "KEYS_PER_RANGE", 100)
    drawn = [np.random.default_rng(i).integers(0, 300, 400 * i, dtype=np.uint64) for i in range(5)]
    found = list(context_tree._merged([np.unique(d, return_counts=True) for d in drawn]))
    keys, counts = np.unique(np.concatenate(drawn), return_counts=True)
    assert len(found) > 5 and max(len(k) for k, _ in found) < 100
    assert np.concatenate([k for k, _ in found]).tolist() == keys.tolist()
    assert np.concatenate([n for _, n in found]).tolist() == counts.tolist()
