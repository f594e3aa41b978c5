"""Operators on documents against brute force, over small tables with odd rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunfleet.llm import jaccard, language, mixture, order, packing, passages, sharding, toxicity
from sunfleet.llm.suffixes import suffix_array
from sunfleet.llm.tokens import read_tokenizer, text_encoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed: int, words: int) -> str:
    """Made-up text for these tests."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdeionrst", k=r.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    a, b = invented(1, 120), invented(2, 90)
    near = a.split()
    near[60] = "changed"
    texts = [a, a, " ".join(near), b, "x " + b[:300] + invented(3, 40), invented(4, 3000), None, "", "  \n ", "Hi.", "é" * 250,
             invented(5, 2) + ", and <|endoftext|> done.", "zz " * 200]
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_suffix_array_sorts_all_suffixes():
    r = np.random.default_rng(1)
    for _ in range(300):
        text = [*r.integers(1, r.integers(2, 6), r.integers(0, 40)).tolist(), 0]
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_match_brute_force(docs, nothing):
    rows = docs.collect()
    texts = [(r.text or "").encode() for r in rows]
    count = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = []
    for r, t in zip(rows, texts, strict=True):
        gone = {k for i in range(len(t) - 199) if count[t[i:i + 200]] > 1 for k in range(i, i + 200)}
        spans = sum(k - 1 not in gone for k in gone)
        want.append((r.doc_id, len(t), len(gone), spans, bytes(c for k, c in enumerate(t) if k not in gone)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)
    assert passages.without_repeats(docs).columns == docs.columns
    assert passages.remove_repeats(nothing).count() == 0


def test_near_duplicates_match_brute_force(docs, nothing):
    rows = docs.collect()
    words = [(r.text or "").lower().split() for r in rows]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = jaccard.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_links) for r in found) == sorted((r.doc_id, n) for r, n in zip(rows, links, strict=True))
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[0] == classes[1] == classes[2] == 0 and classes[3] == 3 and classes[7] == 7
    assert jaccard.near_duplicates(nothing).count() == 0


def test_links_of_repeated_rows_and_of_rows_without_doc_id(spark):
    a, b = invented(30, 100), invented(31, 100)
    rows = [(None, a), (None, a + " more"), (1, b), (1, b), (2, b + " more")]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter([(None, None, 1)] * 2 + [(1, 1, 2)] * 2 + [(2, 1, 2)])


def test_each_text_outlives_its_copies_and_the_cut_of_passages(spark):
    a, b, c, d, e = (invented(i, 80) for i in range(20, 25))
    rows = [(1, a), (1, a), (None, b), (2, b), (None, c), (None, c), (3, d), (4, d), (4, e)]
    left = passages.without_repeats(jaccard.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert Counter(map(tuple, left.collect())) == Counter([(1, a), (2, b), (None, c), (3, d), (4, e)])


def test_columns_named_like_an_operators_own_stay_as_they_are(spark):
    own = ["_row", "n_bytes", "kept", "lang_score", "features", "x", "p", "prediction", "probability", "found"]
    rows = [(i, invented(40 + i, 60), *(f"{c} {i}" for c in own)) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *own])
    known = language.train(docs.select("text", F.lit("en").alias("lang")))
    for kept in (language.keep_identified(docs, known, 0), jaccard.without_near_duplicates(docs), passages.without_repeats(docs)):
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    texts = labels.select("doc_id", F.when(F.col("toxic") == 1, "you grobbler").otherwise("a calm day").alias("text"))  # made up
    for model in (toxicity.train(texts, labels), toxicity.train(texts, labels.limit(0))):
        scored = toxicity.score(docs, model)
        assert scored.columns == ["doc_id", *own, "toxicity"]
        assert sorted(tuple(r)[:-1] for r in scored.collect()) == [(r[0], *r[2:]) for r in rows]


def test_a_bucket_of_many_near_copies_gives_few_links(spark):
    text = invented(9, 200).split()
    rows = [(i, " ".join([*text[:i % 190], f"w{i}", *text[i % 190 + 1:]])) for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard.near_duplicates(frame)
    assert found.select("class_id").distinct().count() == 1
    assert found.agg(F.min("n_links")).first()[0] == 1499


def test_packing_round_trip(docs, nothing):
    encoder = text_encoder(read_tokenizer())
    want = Counter()
    for r in docs.collect():
        want[(r.doc_id, len(encoder.tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1)] += 1
    pieces = packing.pack_documents(docs, window=64, open_windows=3).collect()
    assert sum(p.length for p in pieces) == sum(n * k for (_, n), k in want.items())
    assert {(p.doc_id, p.doc_tokens) for p in pieces} == set(want)
    by_sequence: dict = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(sum(n for _, n in p) < 64 for p in by_sequence.values()) <= 1
    assert packing.pack_documents(nothing).count() == 0


def test_training_order_is_a_permutation_and_round_trips(spark, docs, nothing, tmp_path):
    for size in (1, 2, 5, 1000):
        assert sorted(order.permuted(np.arange(size), size, 7).tolist()) == list(range(size))
    rows = order.materialise(docs, str(tmp_path / "a"), length=50, shard_sequences=7).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    encoder, got = text_encoder(read_tokenizer()), Counter()
    for r in rows:
        assert len(r.ids) == 100 and r.shard == r.slot // 7
        got.update(np.frombuffer(bytes(r.ids), "<u2")[:r.n_tokens].tolist())
    want = Counter(i for r in docs.collect() for i in [*encoder.tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])
    assert got == want
    for slot in (0, 5, 7, 20, len(rows)):
        assert order.read_from(spark, str(tmp_path / "a"), slot).count() == len(rows) - slot
    resumed = order.read_from(spark, str(tmp_path / "a"), 20)
    assert {r.shard for r in resumed.collect()} == set(range(2, 1 + (len(rows) - 1) // 7))
    assert "(shard#" in (plan := resumed._jdf.queryExecution().executedPlan().toString()).split("PartitionFilters")[1] and ">= 2)" in plan
    assert order.materialise(nothing, str(tmp_path / "b")).count() == 0


def test_shards_keep_their_limit_even_for_one_key(spark):
    rows = [(1, 10)] * 400 + [(i, 10) for i in range(200)] + [(7, 5000), (8, None)]
    out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, n_bytes long"), limit=1000)
    sizes = out.groupBy("shard_id").agg(F.sum(F.coalesce("n_bytes", F.lit(0))).alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r["rows"] for r in sizes) == len(rows)
    assert all(r["n"] <= 1000 or r["rows"] == 1 for r in sizes)
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, n_bytes long")).count() == 0


def test_written_shards_hold_every_whole_document(docs, nothing, tmp_path):
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    written = sharding.materialise(sized, str(tmp_path / "a"), limit=4000)
    assert Counter(map(tuple, written.select(*sized.columns).collect())) == Counter(map(tuple, sized.collect()))
    files = written.select("shard_id", F.input_file_name()).distinct()
    assert files.count() == written.select("shard_id").distinct().count() > 1
    assert sharding.materialise(nothing.withColumn("n_bytes", F.lit(0)), str(tmp_path / "b")).count() == 0


def test_mixture_comes_near_its_targets(spark, docs, nothing):
    rows = [(i, f"s{i % 4}" if i % 3 else None, 1 + i % 50) for i in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    chosen = mixture.mix(frame, F.array("source"), F.col("size"))
    for r in chosen.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 1 and r.most <= 3
    assert mixture.target_words({"a": 1, "b": 98, None: 1}) == {"a": 3.0, "b": 94.0, None: 3.0}
    assert mixture.mixed_documents(docs).columns == docs.columns
    assert mixture.mixed_documents(nothing).count() == 0


def test_a_long_document_is_taken_in_part(spark):
    rows = [(1, " ".join(f"w{k}" for k in range(1000)), "en", "a", 0), (2, "one two\n three", "en", "b", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("kept"))
    target = mixture.target_words({"a": 1000, "b": 3})["a"]
    mixed = {r.doc_id: r for r in mixture.mixed_documents(docs).filter("doc_id = 1").collect()}
    assert abs(len(mixed[1].text.split()) - target) <= 1 and rows[0][1].startswith(mixed[1].text)
    assert mixed[1]["size"] == "kept"


def test_ids_equal_those_of_the_tokenizer(spark):
    """Also where small letters are longer than capitals."""
    texts = ["BİLDİRİ.", "İ, x", "Plain words, (with) marks! It's 3.5\n\ttabs", "Σας ΟΔΟΣ.", "", "ﬁne…"]
    model = read_tokenizer()
    flat, counts = text_encoder(model).encode(pa.array(texts))
    plain = [e.ids for e in Tokenizer.from_str(model).encode_batch(texts, add_special_tokens=False)]
    assert np.split(flat, np.cumsum(counts)[:-1])[0].tolist() == plain[0]
    assert flat.tolist() == [i for ids in plain for i in ids]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found: dict[int, dict] = {}
    for r in packing.pack_documents(docs, window=4).collect():
        found.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    joined = {doc: [i for start in sorted(pieces) for i in pieces[start]] for doc, pieces in found.items()}
    assert joined == {k: [*ids, 1] for k, ids in enumerate(plain)}


def test_two_languages_may_share_a_text():
    scores = np.array([[11.0, 0, -20], [-20, 0, 11]])
    assert language.label_words(scores, 12).tolist() == [0, 2]
    draw = np.random.default_rng(4)
    for _ in range(300):
        scores = draw.integers(-9, 9, size=(draw.integers(1, 6), 3)).astype(float)
        paths = list(product(range(3), repeat=len(scores)))
        worth = [sum(scores[k, i] for k, i in enumerate(p)) - 7 * sum(a != b for a, b in pairwise(p)) for p in paths]
        found = tuple(language.label_words(scores, 7).tolist())
        assert worth[paths.index(found)] == max(worth)


def test_overlapping_sources_share_what_only_one_of_them_needs():
    taken = mixture.route({"a": 100, "b": 100, "ab": 100}, {"a": ["a"], "b": ["b"], "ab": ["a", "b"]}, {"a": 200, "b": 100})
    assert taken == {"a": 100, "b": 100, "ab": 100}


def test_language_spans_and_empty_texts(spark, nothing):
    french = "le chat est dans la maison et il mange avec des amis pendant que nous parlons " * 3
    german = "der hund ist nicht in dem haus und wir sprechen auch mit einem freund über das wetter " * 3
    learned = language.train(spark.createDataFrame([(french, "fr"), (german, "de"), (None, "de"), ("x", None)], "text string, lang string"))
    found = language.identify(learned, [french, german, french + german, None, "12 !", "дом"])
    assert [x[0] for x in found[:2]] == ["fr", "de"] and [s[0] for s in found[2][2]] == ["fr", "de"]
    assert found[3] == found[4] == ("und", 0.0, []) and 0 <= found[5][1] <= 1
    assert language.predict(nothing, learned).count() == 0


def test_toxicity_on_made_up_insults(spark, nothing):
    # Every fourth text holds a made-up insult, once in a disguise.
    rows = [(i, invented(i, 60) + (" you gr0bbler!" if i % 8 == 0 else " you grobbler" if i % 4 == 0 else ""), i % 4 == 0) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    texts, labels = frame.select("doc_id", "text"), frame.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    model = toxicity.train(texts, labels.filter("doc_id < 400"))
    held = toxicity.score(texts.filter("doc_id >= 400"), model).join(labels, "doc_id").collect()
    assert sum((r.toxicity >= 0.3) == (r.toxic == 1) for r in held) >= 0.95 * len(held)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score(odd, model).collect())
    assert toxicity.score(nothing.select("doc_id", "text"), toxicity.train(nothing, labels.limit(0))).count() == 0


def test_language_sample_is_bounded_for_each_language(spark):
    rows = [(f"text {i}", "en") for i in range(3000)] + [("copy", "de")] * 2000 + [("rare", "fr"), (None, "fr"), ("x", None)]
    sample = language.smallest_hashes(spark.createDataFrame(rows, "text string, lang string"), 600)
    found = Counter(r.lang for r in sample.collect())
    assert set(found) == {"en", "de", "fr"} and max(found.values()) <= 600
    assert found["en"] > 500 and found["de"] == found["fr"] == 1


def test_copies_of_one_text_leave_the_others_in_the_language_sample(spark):
    rows = [("copy", "de")] * 20000 + [(f"text {i}", "de") for i in range(300)]
    sample = language.smallest_hashes(spark.createDataFrame(rows, "text string, lang string"), 600)
    assert sample.count() == sample.distinct().count() == 301
