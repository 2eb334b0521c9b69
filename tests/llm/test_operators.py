"""Operators on small invented tables, against plain versions, exact round trips or held-out accuracy."""

import base64
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablework.llm import near_duplicates as nd
from tablework.llm.chat import format_conversations, learned_text, read_turns
from tablework.llm.components import connected_components
from tablework.llm.context_tree import language_scores
from tablework.llm.decontamination import benchmark_overlap
from tablework.llm.grades import fit_grades, graded
from tablework.llm.licenses import PHRASES, license_scan
from tablework.llm.line_rules import clean_documents, quality_rules
from tablework.llm.mixing import mixed, mixing_plan
from tablework.llm.secrets import find_secrets, mask_secrets, secret_spans
from tablework.llm.storage import fresh_path
from tablework.llm.warc import ArchiveError, encode_record, read_archives, read_records, with_revisits, write_archives
from tests.llm import plain


def by_id(df, *columns):
    return {r[0]: tuple(r[1:]) if len(columns) > 1 else r[1] for r in df.select("id", *columns).collect()}


def test_near_duplicates_match_brute_force(documents, rows):
    got = by_id(nd.near_duplicates(documents), "n_shingles", "component_id")
    assert got == plain.components([r[:2] for r in rows])


def test_large_groups_are_cut_without_losing_links(documents, rows, monkeypatch):
    monkeypatch.setattr(nd, "SKETCHES_PER_PART", 4)
    monkeypatch.setattr(nd, "SHINGLES_PER_PART", 300)
    got = by_id(nd.near_duplicates(documents), "n_shingles", "component_id")
    assert got == plain.components([r[:2] for r in rows])


def test_pages_of_one_template(spark, monkeypatch):
    """Invented pages of which half is a shared menu; a few are near copies of others."""
    monkeypatch.setattr(nd, "SKETCHES_PER_PART", 20)
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    menu = [word() for _ in range(60)]
    pages = [menu + [word() for _ in range(60)] for _ in range(300)]
    pages += [p[:100 + i] + [word()] + p[101 + i:] for i, p in enumerate(pages[:15])]
    docs = [(i, " ".join(p)) for i, p in enumerate(pages)]
    want = plain.components(docs)
    assert sum(i != c for i, (_, c) in want.items()) == 15
    frame = spark.createDataFrame([*docs, docs[3]], "id long, text string")
    assert by_id(nd.near_duplicates(frame, "id"), "n_shingles", "component_id") == want
    rare = {}
    for r in nd.rarest_shingles(frame, 75, 5).collect():
        rare.setdefault(r.id, set()).add(r.grp)
    assert all(rare[i] & rare[300 + i] for i in range(15)) and not set(rare) & set(range(15, 300))


def test_pages_with_mostly_own_shingles_are_left_out_before_any_join(spark):
    """Invented pages: ten share half their words, 10 and 11 are near copies, and 12 stands for two texts."""
    page = lambda name, own: " ".join([*(f"menu{i}" for i in range(40)), *(f"{name}{i}" for i in range(own))])
    docs = [(i, page(f"p{i}x", 40)) for i in range(10)] + [(10, page("q", 40)), (11, page("q", 41)), (12, page("r", 40)), (12, page("q", 42))]
    left = nd.mostly_shared(spark.createDataFrame([*docs, docs[3]], "id long, text string"), 75, 5)
    assert sorted(r.id for r in left.collect()) == [10, 11, 12, 12]


def test_meetings_name_the_hub_and_parts_of_each_group(spark):
    buckets = [(7, i, 10) for i in range(1, 6)] + [(8, i, 10) for i in range(1, 6)] + [(9, 4, 10), (9, 6, 5), (10, 6, 5)]
    got = nd._meetings(spark.createDataFrame(buckets, "grp long, id long, size long"), 20)
    assert sorted(got.select("grp", "id", "size", "hub", "parts").collect()) == [*((7, i, 10, 1, 3) for i in range(1, 6)), (9, 4, 10, 4, 1), (9, 6, 5, 4, 1)]


def test_sketch_similarity_is_close():
    random = np.random.default_rng(1)
    values = random.integers(1, 2**63, 3000, dtype=np.uint64)
    for shared in (500, 1000, 1500, 1900):
        a, b = values[:2000], values[2000 - shared:4000 - shared]
        guess = nd.similarity(nd.sketch(a), len(a), nd.sketch(b)[None], np.array([len(b)]))[0]
        assert abs(guess - shared / (len(a) + len(b) - shared)) < nd.SLACK
    assert (nd.sketch(values) == np.maximum(nd.sketch(values[:900]), nd.sketch(values[900:]))).all()


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200}


def test_quality_counts_match_brute_force(documents, rows):
    got = by_id(quality_rules(documents), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == {i: plain.quality(t) for i, t, _ in rows}


@pytest.mark.parametrize(("menu", "kept"), [(18, 120), (57, 0)])
def test_menus_go_from_every_page(spark, menu, kept):
    """Pages of one host with a shared menu and own text, 60 words in all, beside some odd ones."""
    rng = random.Random(menu)
    own = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared = [own(3) for _ in range(menu // 3)]
    docs = [(i, "\n".join([*shared[:4], own(30 - menu // 2), own(30 - menu // 2), f"  {shared[-1].upper()} {i}", *shared[4:-1]]), "h") for i in range(120)]
    docs += [(200, None, "h"), (201, "", "h"), (202, own(50), None), (203, own(50) + "\n" + shared[0], "other"), (204, own(50) + "\n\n" + shared[0] + "\n" + shared[0], "h")]
    frame = spark.createDataFrame([*docs, docs[7], docs[-1]], "doc_id long, text string, source string")
    want = plain.without_shared_lines(docs)
    assert by_id(quality_rules(frame), "removed_words", "kept") == {i: w[:2] for i, w in want.items()}
    left = clean_documents(frame).collect()
    assert {r.doc_id: r.text for r in left} == {i: w[2] for i, w in want.items() if w[1]}
    assert sum(r.doc_id < 120 for r in left) == (kept + 1 if kept else 0)  # one row is repeated


def test_lines_of_many_documents_go_from_large_hosts_too(spark):
    own = "concat_ws(' ', w, w, w, w, w)"  # made up: the id in letters, as digits don't count
    docs = spark.range(60_000).selectExpr("id AS doc_id", "translate(id, '0123456789', 'abcdefghij') AS w", "'h' AS source")
    docs = docs.selectExpr("doc_id", f"if(doc_id < 110, concat({own}, '\nAccept all cookies'), {own}) AS text", "source")
    assert quality_rules(docs).where("removed_words = 3").count() == 110


def test_repeated_rows_stay_once(spark):
    from corpus_pipeline import near_copies

    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (None, "m n o p q r"), (2, "s t u v w x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, map(tuple, near_copies(spark, docs, "").collect()))) == sorted(map(str, set(rows)))


def test_benchmark_overlap_matches_brute_force(documents, rows, spark, monkeypatch):
    items = [(i, " ".join((t or "").split()[3:40]).title()) for i, t, _ in rows[::7]] + [(900, "one two"), (901, None), (901, "one"), (902, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = plain.overlap([r[:2] for r in rows], items)
    assert by_id(benchmark_overlap(documents, table), "n_words", "n_hit", "items", "contaminated") == want
    monkeypatch.setattr("tablework.llm.decontamination.BYTES_PER_PASS", 900)
    assert by_id(benchmark_overlap(documents, table), "n_words", "n_hit", "items", "contaminated") == want


def test_search_tables_follow_the_benchmark_text():
    from tablework.llm.decontamination import search_strings

    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(10_000, 99_999, n))) for n in [400] * 500 + [3] * 50]
    tables = search_strings(pa.array(texts), np.arange(len(texts)), 13)
    assert sum(t.size() for t in tables) < 16 * sum(map(len, texts))


def test_licence_phrases_match_brute_force(documents, rows):
    got = by_id(license_scan(documents), "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == {i: plain.licence_places(t, PHRASES) for i, t, _ in rows}


def test_licence_notice_with_a_changed_word(spark):
    text = "x y Permission is hereby granted, free of charge, to every person obtaining a copy of this software and more"
    row = license_scan(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.base_labels, row.n_base) == ("mit", "", 0) and 0.8 <= row.score < 1


def test_mix_reaches_its_targets(documents, spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('w ', cast(5 + id % 50 AS int)) AS text", "if(id % 3 = 0, 'a', concat('b', id % 7)) AS source")
    plan = mixing_plan(docs).groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.expr("size * copies")).alias("taken")).collect()
    assert sum(r.target for r in plan) == pytest.approx(1.5 * sum(r["size"] for r in plan))
    assert all(abs(r.taken / r.target - 1) < 0.1 and r.target <= 2 * r["size"] * 1.0001 for r in plan)
    copies = by_id(mixing_plan(documents), "copies")
    out = mixed(documents)
    assert out.columns == documents.columns and max(copies.values()) <= 2
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == {i: n for i, n in copies.items() if n}


def test_language_scores(documents, rows):
    got = by_id(language_scores(documents, F.col("doc_id") % 5 != 0), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    tokens = {i: plain.WORD.findall(plain.low(t)) + [""] for i, t, _ in rows}
    counts = plain.Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert got[i][:3] == (len(words), sum(counts[w] > 0 for w in words), total) and got[i][3] == pytest.approx(base)
        assert got[i][4] < 0
    long = max(rows, key=lambda r: len(r[1] or ""))
    assert -got[long[0]][4] / np.log10(2) < 5 * len(long[1].encode())  # well under 8 bits a byte


def test_context_tree_matches_plain_version(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["ab", "abc", "bé", "cab", "\n"], k=rng.randint(0, 40))) for _ in range(30)] + [None, "", "zzz", "ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = by_id(language_scores(docs, F.col("doc_id") < 20), "score")
    want = plain.context_tree_bits(texts[:20], texts)
    assert [-got[i] / np.log10(2) for i in range(len(texts))] == pytest.approx(want, rel=1e-5)


def test_rare_long_contexts_have_their_own_estimates(spark, monkeypatch):
    # made up: the digit after "abcd" depends on the letter before it
    rng = random.Random(4)
    docs = [(i, "".join(rng.choices("mnopqrstuvwxyz ", k=900)) + " xabcd1 yabcd2 m") for i in range(80)] + [(100, "xabcd1 "), (101, "xabcd2 ")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    got = by_id(language_scores(docs, F.col("doc_id") < 100), "score")
    assert got[100] > got[101] + 1
    monkeypatch.setattr("tablework.llm.context_tree.FREQUENT_GRAMS", 50)  # most sequences are joined
    assert by_id(language_scores(docs, F.col("doc_id") < 100), "score") == pytest.approx(got)


def test_code_lengths_are_probabilities():
    from tablework.llm import context_tree as ct

    rng = np.random.default_rng(3)
    contexts = np.unique(rng.integers(97, 100, (40, 5)) @ (256 ** np.arange(5)))
    keys = (contexts[:, None] * 256 + np.arange(256)).ravel()
    groups = ct.LongContexts(keys, np.where(rng.random(len(keys)) < 0.02, rng.integers(1, 90_000, len(keys)), 0))
    bits = groups.code_lengths(ct.ShortContexts(*groups.sums()))
    assert np.allclose((2.0 ** -bits.reshape(-1, 256)).sum(1), 1)


def test_grades_hold_out(spark):
    rng = random.Random(8)  # invented words; "zug", "vex" stand for insults and "%%" for markup junk
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    docs, grades = [(-1, None), (-2, "")], []
    for i in range(900):
        text = rng.choices(words, k=60)
        if i % 3 == 0:
            text[rng.randrange(60)] = rng.choice(["zug", "vex"])
        if i % 3 == 1:
            text = [w + "%%" for w in text]
        docs.append((i, " ".join(text)))
        grades.append((i, i % 3))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    model = fit_grades(docs, spark.createDataFrame(grades[:600] + [(5, None)], "doc_id long, grade int"))
    got = by_id(graded(docs, model), "expected_grade", "kept")
    assert len(got) == 902 and (np.diff(model.thresholds) >= 0).all()
    assert np.mean([got[i][1] == (i % 3 == 2) for i in range(600, 900)]) > 0.9


def test_slopes_follow_the_likelihood_of_the_grades():
    from tablework.llm.grades import GradeModel, slopes

    grades, levels, thresholds = np.array([0, 1, 2, 2, 3]), np.array([-1.0, 0.3, 2.0, -2.0, 0.1]), np.array([-0.7, 0.2, 1.5])

    def likelihood(levels, thresholds):
        above = np.column_stack([np.ones(5), GradeModel(np.zeros(1), thresholds).chances(levels), np.zeros(5)])
        return np.log([above[i, g] - above[i, g + 1] for i, g in enumerate(grades)])

    by_level, by_threshold = slopes(GradeModel(np.zeros(1), thresholds).chances(levels), grades)
    assert by_level == pytest.approx((likelihood(levels + 1e-6, thresholds) - likelihood(levels - 1e-6, thresholds)) / 2e-6, abs=1e-6)
    for k, step in enumerate(np.eye(3) * 1e-6):
        assert by_threshold[k] == pytest.approx((likelihood(levels, thresholds + step) - likelihood(levels, thresholds - step)).sum() / 2e-6, abs=1e-6)


#: Made up for the tests: a key-shaped structure and a token header; neither opens anything.
KEY = base64.b64encode(b"\x30\x2e\x02\x01\x00\x02\x20" + bytes(range(1, 33)) + b"\x02\x01\x07\x04\x04abcd").decode()
TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (json.dumps({"alg": "HS256", "typ": "JWT"}).encode(), b'{"sub":"x"}', b"0123456789"))


def test_secrets(spark):
    text = f"é PassWord = 'hunter22' token=abc AKIA{'Q' * 16} {'ab12' * 6} {KEY} {KEY[:-8]}AAAA {TOKEN} a.{TOKEN[3:]}"
    found = find_secrets(text)
    assert [f for f in found if f[1] in ("assign", "access", "hex")] == plain.base_secrets(text)
    assert [text[s:e] for s, k, e in found if k == "private_key"] == [KEY]
    assert [text[s:e] for s, k, e in found if k == "signed_token"] == [TOKEN]
    assert "hunter22" not in mask_secrets(text) and mask_secrets(None) is None and find_secrets("") == []
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(secret_spans(F.col("text")).alias("s")).collect()
    assert [len(r.s) for r in rows] == [len(found), 0, 0]


def test_private_keys_with_escaped_line_breaks():
    # made up: a key-shaped structure of several lines that opens nothing
    key = base64.b64encode(b"\x30\x81\xcf\x02\x01\x00\x04\x81\xc7" + bytes(range(56, 255)) + b"\x05\x00").decode()
    lines = ["-----BEGIN PRIVATE KEY-----", *(key[i:i + 64] for i in range(0, len(key), 64)), "-----END PRIVATE KEY-----", ""]
    assert "/" in key
    for pem in ("\n".join(lines), "\\n".join(lines), "\\r\\n".join(lines), "\\\\n".join(lines), json.dumps("\n".join(lines)).strip('"').replace("/", "\\/")):
        masked = mask_secrets(f'{{"type": "x", "private_key": "{pem}", "id": 1}}')
        assert masked.startswith('{"type": "x", "private_key": "[private_key]') and key[-20:] not in masked


def _element(tag, *parts):
    body = b"".join(parts)
    return bytes([tag]) + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")) + body


def test_encrypted_and_bare_private_keys():
    # made up: structures in the form of keys, filled with counted bytes; they open nothing
    filling = bytes(range(256))
    locked = _element(0x30, _element(0x30, _element(6, bytes.fromhex("2a864886f70d01050d")), _element(0x30)), _element(4, filling))
    digest = _element(0x30, _element(0x30, _element(6, bytes.fromhex("608648016503040201")), _element(5)), _element(4, filling))
    plain_key = _element(0x30, _element(2, b"\0"), _element(0x30, _element(6, b"*")), _element(4, filling))
    text_of = lambda b: len(b).to_bytes(4, "big") + b
    ssh = b"openssh-key-v1\0" + text_of(b"none") + text_of(b"none") + text_of(b"") + b"\0\0\0\1" + text_of(filling[:60]) + text_of(filling)

    def wrapped(data, by="\n"):
        text = base64.b64encode(data).decode()
        return by.join(text[i:i + 64] for i in range(0, len(text), 64))

    for data in (locked, plain_key, ssh):
        for body in (wrapped(data), wrapped(data, "\r\n"), wrapped(data, "\\n"), wrapped(data, "\n    "), base64.b64encode(data).decode()):
            assert mask_secrets(f"see {body}\nand words") == "see [private_key]\nand words"
        assert mask_secrets(f"a\n-----BEGIN ENCRYPTED PRIVATE KEY-----\n{wrapped(data)}\n-----END ENCRYPTED PRIVATE KEY-----\nb") == "a\n[private_key]\nb"
        assert find_secrets(wrapped(data)[:-70]) == []
    assert find_secrets(wrapped(digest)) == []
    old = f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{wrapped(filling)}\n-----END RSA PRIVATE KEY-----"
    assert mask_secrets(f"x {old} y") == "x [private_key] y" == mask_secrets(f"x {old} y".replace("\n", "\\n"))


def test_chat_round_trip(spark):
    # made up: turns full of the template's control strings
    hard = ["\\### a: </turn>\nb", "#### </turn", "<\\/turn> <\\\\/turn>", "$1 \\", ""]
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(hard + ["ok"])]
    turns += [(2, 0, "assistant", "first"), (2, 1, None, None), (3, 0, "we: ird</turn>", "x")]
    out = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in out.select("conv_id", "valid", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()}
    for c in (1, 2, 3):
        assert [tuple(t) for t in got[c].turns] == [(r or "", t or "") for i, _, r, t in turns if i == c]
    assert got[1].learned == hard[1] + hard[3] + "ok" and got[1].valid and not got[2].valid


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://x/{i}", t) for i, t in enumerate([None, b"", b"a" * 1000, b"a" * 1000, b"a" * 999, b"a" * 999, "é".encode() * 70_000, b"a" * 1000])]
    records = spark.createDataFrame(pages, "order long, target_uri string, payload binary").withColumn("record_id", F.col("order").cast("string"))
    records = with_revisits(records.withColumn("payload", F.coalesce("payload", F.lit(b""))))
    got = {int(r.record_id): r for r in read_archives(write_archives(records, fresh_path(spark, "test")), payloads=True).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {i: "7" if i in (2, 3) else None for i in range(8)}
    assert all(r.verified and r.payload_bytes == len(pages[i][2] or b"") for i, r in got.items())
    assert all(r.payload == (pages[i][2] or b"") for i, r in got.items() if r.record_type == "response")
    assert write_archives(records.limit(0), fresh_path(spark, "test")).count() == 0


def test_damaged_archives_are_refused(tmp_path):
    whole = encode_record("a", None, b"x" * 5000, None, "2024-01-01T00:00:00Z") * 2
    path = tmp_path / "a.warc.gz"
    path.write_bytes(whole)
    with path.open("rb") as f:
        assert [r["payload_bytes"] for r in read_records(f)] == [5000, 5000]
    path.write_bytes(whole[:-40])
    with path.open("rb") as f, pytest.raises(ArchiveError):
        list(read_records(f))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    model = fit_grades(docs, spark.createDataFrame([], "doc_id long, grade int"))
    for out in (nd.near_duplicates(docs), quality_rules(docs), clean_documents(docs), license_scan(docs), mixing_plan(docs), mixed(docs),
                benchmark_overlap(docs, items), language_scores(docs, F.lit(True)), graded(docs, model), docs.select(secret_spans(F.col("text")))):
        assert out.count() == 0
