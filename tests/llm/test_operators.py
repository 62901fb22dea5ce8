"""Every operator on odd rows and empty tables, and against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from storeline.llm import personal_data, repeated_text, secret_scan, toxicity
from storeline.llm.embedding_dedup import near_duplicate_vectors
from storeline.llm.piece_codec import PieceCodec, decode_documents, encode_documents, load_vocabulary
from storeline.llm.quality_model import fit_quality_model, score_quality
from storeline.llm.quality_rules import apply_quality_rules
from storeline.llm.repeated_text import remove_repeated_text
from storeline.llm.simhash_dedup import fingerprint, keep_one_of_each, near_duplicates
from storeline.llm.source_mix import mix_sources, poisson_cdf, source_rates
from tests.llm.conftest import SENTENCE, TEXTS


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("crowd", [50_000, 1])
def test_repeated_text_equals_brute_force(spark, crowd):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(900)]
    shared = [" ".join(rng.choices(words, k=60)) for _ in range(6)]  # made-up passages
    texts = [" ".join(rng.choices(words, k=rng.randrange(60)) + rng.choices(shared, k=rng.randrange(3))
                      + rng.choices(words, k=9)) for _ in range(40)] + TEXTS
    length, seen = 200, Counter()
    raw = [(t or "").encode() for t in texts]
    for t in raw:
        seen.update(t[i:i + length] for i in range(len(t) - length + 1))
    got = by_id(remove_repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), crowd=crowd))
    for i, t in enumerate(raw):
        gone = np.zeros(len(t) + 1, bool)
        for s in range(len(t) - length + 1):
            if seen[t[s:s + length]] > 1:
                gone[s:s + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(t), int(gone.sum()), runs)
        assert bytes(got[i].kept) == kept and got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_work_on_near_copies_grows_with_their_number(spark, monkeypatch):
    # Made-up texts that are alike but for a number, so their runs share grams and places.
    rng = random.Random(8)
    head, tail = (" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60)) for _ in range(2))
    compared, find = [], repeated_text.shared_runs

    def counted(*args):
        found = find(*args)
        compared.append(found[1].count())
        return found

    monkeypatch.setattr(repeated_text, "shared_runs", counted)
    for size in (100, 400):
        docs = spark.createDataFrame([(i, f"{head} {i:06d} {tail}") for i in range(size)], "doc_id long, text string")
        got = remove_repeated_text(docs, crowd=20).collect()
        assert len(got) == size and all(r.n_removed == r.n_bytes for r in got)
        assert len(compared) > 1 and sum(compared) < 12 * size
        compared.clear()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(300)]
    texts = list(TEXTS)
    for _ in range(12):
        words = rng.choices(base, k=120)
        texts += [" ".join(words + ["end"] * rng.randrange(3)) for _ in range(5)]
    prints = [fingerprint((t or "").encode()) for t in texts]
    for t, p in zip(texts[:9], prints):  # majority bits, one by one
        words = re.findall(rb"[^ \t-\r]+", (t or "").encode().lower())
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert p == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                lo, hi = sorted((group[i], group[j]))
                group = [lo if g == hi else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {i: r.component_id for i, r in by_id(near_duplicates(docs)).items()} == dict(enumerate(group))
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == sorted(set(group))


def test_different_texts_with_one_id_stay(spark):
    # Made-up rows: 42 is also the hash of a NULL text.
    rows = [(1, SENTENCE), (1, "another text altogether"), (42, "a third text of its own"), (None, None), (None, ""),
            (None, SENTENCE), (7, SENTENCE), (1, SENTENCE)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text or None) for r in kept) == Counter(rows[:4])


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 32))
    v = np.vstack([centres[i % 20] + rng.standard_normal(32) * 0.2 for i in range(200)])
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)]
    rows += [(200, rows[0][1]), (201, None), (202, [0.0] * 32), (203, [float("nan")] * 32), (204, [None] * 32),
             (205, [1.0, 2.0]), (206, [2.0, 4.0]), (207, [])]
    got = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.vstack([v, v[:1]]) / np.linalg.norm(np.vstack([v, v[:1]]), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    want = links.sum(axis=1) - 1
    have = np.array([got[i].n_links for i in range(201)])
    assert (have <= want).all() and have.sum() >= 0.9 * want.sum() > 0
    assert [got[i].n_links for i in range(201, 208)] == [0, 0, 0, 0, 1, 1, 0]
    assert got[206].component_id == 205 and not got[206].kept and got[201].kept


def test_codec_equals_the_library(model_file):
    codec, sp = PieceCodec(load_vocabulary(model_file)), sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng, pieces = random.Random(1), sorted(load_vocabulary(model_file).pieces)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(pieces, k=rng.randrange(8))) for _ in range(2000)]
    texts += ["".join(rng.choices("ab  \n▁éＡ①<>/0_-日😀", k=rng.randrange(20))) for _ in range(2000)]
    for t in texts:
        ids = sp.encode(t, add_eos=True)
        assert codec.encode(t) == ids and codec.decode(ids) == sp.decode(ids)


def test_codec_on_tables(odd_docs, model_file):
    coded = encode_documents(odd_docs, model_file)
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    back = by_id(decode_documents(coded, model_file))
    for i, r in by_id(coded).items():
        ids = sp.encode(TEXTS[i] or "", add_eos=True)
        assert r.ids == ids and r.n_tokens == len(ids) and back[i].text == sp.decode(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(sp.decode(ids).encode()).hexdigest()


def test_quality_statistics_equal_brute_force(odd_docs):
    got = by_id(apply_quality_rules(odd_docs))
    for i, t in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == \
            (len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))
        assert got[i].base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_personal_data_spans():
    # Made-up personal data.
    text = "mail a.b@c.example d@e, card 4111 1111 1111 1111 or 4111111111111112, +1 (555) 010-0199, 10.0.0.256 10.0.0.25"
    found = [(k, text[s:e]) for k, s, e, _ in personal_data.find_spans(text)]
    assert found == [("email", "a.b@c.example"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199"),
                     ("ip", "10.0.0.25")]
    kinds = lambda t: [s[0] for s in personal_data.find_spans(t)]
    assert kinds("pay to account GB82 WEST 1234 5698 7654 32 now") == ["iban"]
    assert kinds("pay to account GB83 WEST 1234 5698 7654 32 now") == []
    assert kinds("call 555-010-0199") == ["local_phone"] and kinds("part 555-010-0199") == []
    assert kinds("1" * 200000 + "@" * 1000 + "a" * 200000) == []


def test_account_numbers_end_before_the_next_word():
    # Made-up texts around the example numbers of the standard.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    ibans = lambda t: [t[s:e] for k, s, e, _ in personal_data.find_spans(t) if k == "iban"]
    assert ibans(f"IBAN {german} BIC COBADEFFXXX") == [german]
    assert ibans(f"{german.replace(' ', '')} 2024 PAID") == [german.replace(" ", "")]
    assert ibans(f"REF AB12 NO {german} {british} 17") == [german, british]
    assert ibans("DE88 3704 0044 0532 0130 00 BIC COBADEFFXXX") == ibans(german + "0") == []
    # No length is known for this country code, so the check alone finds the end.
    other = next(t for n in range(100) if personal_data.iban_valid(t := f"ZZ{n:02d} 1234 5678 9012 3456"))
    assert ibans(f"{other} BIC") == [other]


def test_account_numbers_that_pass_as_cards_are_found():
    # Made-up Austrian account numbers; the digits of about a tenth also pass as a card number.
    rng, seen = random.Random(9), Counter()
    for _ in range(600):
        body = "".join(rng.choices("0123456789", k=16))
        text = next(t for n in range(2, 99) if personal_data.iban_valid(t := f"AT{n:02d}{body}"))
        kinds = [kind for kind, *_ in personal_data.find_spans(f"account {text}, please")]
        assert "iban" in kinds
        seen.update(kinds)
    assert seen["card"] > 20


def test_overlaps_equal_comparing_all_spans():
    rng = random.Random(2)
    for _ in range(300):
        spans = [("x", s, s + rng.randrange(1, 9)) for s in rng.choices(range(60), k=6)]
        taken = [(s, s + rng.randrange(1, 9)) for s in rng.choices(range(60), k=4)]
        want = [x for x in spans if not any(s < x[2] and x[1] < e for s, e in taken)]
        assert sorted(personal_data._apart(spans, taken)) == sorted(want)


def test_secret_formats_are_learned(spark):
    # Made-up credentials: named values of one format, and a bare token of the same format.
    rng = random.Random(4)
    token = lambda: "tk_" + "".join(rng.choices("0123456789abcdef", k=18))
    rows = [(i, f"password={token()} and more") for i in range(60)] + [(60, f"see {token()} here"),
                                                                      (61, "a Long-Identifier-Name2 here"), (62, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {i: [s.kind for s in r.spans] for i, r in by_id(secret_scan.find_secrets(docs)).items()}
    assert spans[0] == ["assign"] and spans[60] == ["format"] and spans[61] == spans[62] == []
    clean = by_id(secret_scan.redact_secrets(docs))
    assert clean[0].text == "[assign] and more" and clean[60].text == "see [format] here" and clean[62].text is None


def labelled(spark, n=400):
    """Made-up labelled sentences: toxic ones insult and often name one group."""
    rng = random.Random(6)
    words = [f"word{i}" for i in range(200)]
    docs, labels = [], []
    for i in range(n):
        bad = i % 4 == 0
        text = rng.choices(words, k=40) + (["awfulfool", "idiotic"] if bad else []) + \
            (["muslim"] if bad and i % 8 == 0 or i % 40 == 1 else [])
        junk = i % 3 == 0
        docs.append((i, " ".join(w + ("$$$" if junk else "") for w in text)))
        labels.append((i, int(not junk), int(bad)))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_classifiers_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    held = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    toxic = toxicity.fit_toxicity_model(docs, labels)
    wrong = toxicity.score_toxicity(docs, toxic).join(held, "doc_id").where("(score >= 0.5) != (toxic = 1)").count()
    assert wrong == 0 < held.count()
    assert toxic.score("the muslim community met today") < 0.5
    model = fit_quality_model(docs, labels)
    assert score_quality(docs, model).join(held, "doc_id").where("(score >= 0.3) != (quality = 1)").count() == 0


def test_twins_get_even_scores():
    # Term 0 marks toxic texts, term 1 names a group that they often name, term 2 another group.
    labels = np.array([1, 1, 1, 0, 0, 0, 0, 0])
    own = [[0, 1], [0, 1], [0, 1], [1], [], [], [2], []]
    twins = [[0, 2], [0, 2], [0, 2], [2], None, None, [1], None]
    _, free = toxicity.fit_weights(labels, own, twins, 3, evenness=0.0)
    _, even = toxicity.fit_weights(labels, own, twins, 3, evenness=50.0)
    assert abs(even[1] - even[2]) < 0.1 < free[1] - free[2]


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small").otherwise("big")
                                     .alias("source"), F.lit(10).alias("n_chars"), F.lit("x").alias("copy"))
    mixed = mix_sources(docs, weights={"small": 0.5, "big": 0.5})
    share = {r["source"]: r["count"] / 20000 for r in mixed.groupBy("source").count().collect()}
    assert share["small"] == pytest.approx(0.5, abs=0.03) and share["big"] == pytest.approx(0.5, abs=0.03)
    same = mix_sources(docs.repartition(7), weights={"small": 0.5, "big": 0.5}, max_broadcast_sources=0)
    count = lambda df: Counter((r.doc_id, r.copy) for r in df.collect())
    assert count(mixed) == count(same)
    first, cdf = poisson_cdf(2.0)
    assert first == 0 and cdf[:2] == pytest.approx([0.1353, 0.4060], abs=1e-4)
    for rate in (2.0, 2000.0, 1e6):
        first, cdf = poisson_cdf(rate)
        assert len(cdf) < 40 + 25 * rate ** 0.5 and cdf[-1] > 0.999999
        assert first + sum(1 - p for p in cdf) == pytest.approx(rate, rel=1e-6)  # the mean


def test_rows_without_an_id_draw_on_their_own(spark):
    docs = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"),
                                    F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"), F.lit(10).alias("n_chars"))
    for limit in (100, 0):
        mixed = mix_sources(docs, weights={"a": 0.75, "b": 0.25}, max_broadcast_sources=limit)
        share = {r["source"]: r["count"] / 4000 for r in mixed.groupBy("source").count().collect()}
        assert share == {"a": pytest.approx(0.75, abs=0.05), "b": pytest.approx(0.25, abs=0.05)}


def test_operators_take_odd_rows_and_empty_tables(spark, odd_docs, no_docs, model_file):
    n = odd_docs.count()
    labels = spark.createDataFrame([(3, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    for docs, size in ((odd_docs, n), (no_docs, 0)):
        assert remove_repeated_text(docs).count() == size
        assert secret_scan.find_secrets(docs).count() == personal_data.find_personal_data(docs).count() == size
        assert near_duplicates(docs).count() == apply_quality_rules(docs).count() == size
        assert encode_documents(docs, model_file).count() == size
        assert score_quality(docs, fit_quality_model(docs, labels)).count() == size
        assert toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels)).count() == size
        assert mix_sources(docs, copy_col=None).columns == docs.columns
        assert source_rates(docs).count() == docs.select("source").distinct().count()


def test_pipeline_stages_take_odd_rows(spark, odd_docs, no_docs, tmp_path):
    spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    for start in (odd_docs, no_docs):
        docs = start
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == start.columns, name
    assert SENTENCE and corpus_pipeline.run(spark, str(tmp_path)).count() > 0
