"""Toxicity of whole documents: boosted trees over a few dense text features.

The features are the density of words typical of toxic texts, how near they
stand to a second-person word, and the rates of capitals, punctuation and
disguised words.  Isotonic regression turns the trees' output into a score
that can be read as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunfleet.llm.common import set_apart, stored, text_slices
from sunfleet.llm.letters import code_points

LEXICON_ROWS = 20_000
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
# A lexicon word stands in this many sampled texts at least, and its log odds are this many errors from zero.
MIN_TEXTS, MIN_Z, MIN_LOG_ODDS = 5, 3.0, 1.0
NEAR_WORDS = 5
# Words that address the reader, in the languages of the corpus.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine euch euer tu te toi ton ta tes vous votre "
                 "vos ti tus usted ustedes").split()
# Characters written in place of letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i"}
FEATURES = ("lexicon_rate", "lexicon_hits", "lexicon_weight", "near_second_person", "second_person_rate",
            "capital_rate", "shouted_rate", "punctuation_rate", "exclamation_rate", "disguised_rate", "log_words")


@dataclass
class ToxicityModel:
    lexicon: dict[int, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point below 65536 its plain letter's value (0: none) and its kind:
    1 small letter, 2 capital, 3 disguise, 4 other printable sign."""
    value, kind = np.zeros(65536, np.uint64), np.zeros(65536, np.uint8)
    for i in range(65536):
        c = chr(i)
        if c.isalpha():
            kind[i] = 2 if c.isupper() else 1
            value[i] = ord(c.lower()[0])
        elif c in DISGUISES:
            kind[i], value[i] = 3, ord(DISGUISES[c])
        elif not c.isspace() and c.isprintable():
            kind[i] = 4
    return value, kind


class Words:
    """The words of many texts at once: a hash that sees through disguises, and their signs."""
    value, kind = _tables()

    def __init__(self, texts: list[str | None]):
        flat, starts = code_points(texts)
        self.starts = starts
        code = np.minimum(flat, 65535).astype(np.int64)
        self.kinds = self.kind[code]
        inside = (self.kinds > 0) & (self.kinds < 4)
        at = np.flatnonzero(inside)
        self.first = np.flatnonzero(~np.append(False, inside[:-1])[at])
        place = np.arange(len(at)) - np.repeat(self.first, np.diff(np.append(self.first, len(at))))
        letters = _mix(self.value[code[at]] * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64))
        pick = (lambda x: np.add.reduceat(x, self.first)) if len(self.first) else (lambda x: x[:0])
        # A trailing sign such as "!" belongs to the sentence, so a word with signs counts in two ways.
        plain = np.isin(self.kinds[at], (1, 2))
        last = np.append(self.first[1:], len(at)) - 1
        tail = ~plain[last] & (last > self.first) if len(at) else np.zeros(0, bool)
        self.hash = pick(letters)
        self.hash = np.where(tail, self.hash - letters[last], self.hash) if len(at) else self.hash
        self.letters = pick(plain.astype(np.int64))
        self.capitals = pick((self.kinds[at] == 2).astype(np.int64))
        self.disguises = pick((~plain).astype(np.int64)) - tail
        self.marks = np.searchsorted(at[self.first], np.append(starts, len(flat)))
        self.flat = flat


def _hash_of(word: str) -> int:
    return int(Words([word]).hash[0])


def _lexicon(sample: DataFrame) -> dict[int, float]:
    """Hashes and weights of the words that set toxic texts apart in ``sample`` (text, toxic)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(batch.column("text").to_pylist())
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.marks))
            order = np.lexsort((words.hash, text))
            h, t = words.hash[order], text[order]
            new = np.append(True, (h[1:] != h[:-1]) | (t[1:] != t[:-1])) if len(h) else np.zeros(0, bool)
            toxic = np.asarray(batch.column("toxic").to_pylist(), np.int64)
            key, back = np.unique(h[new], return_inverse=True)
            hits = np.bincount(back, toxic[t[new]], len(key)).astype(np.int64)
            yield pa.record_batch({"word": pa.array(key.view(np.int64)), "toxic": pa.array(hits),
                                   "n": pa.array(np.bincount(back, minlength=len(key)).astype(np.int64))})

    size = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    clean, toxic = size[0] - size[1], size[1]
    a, b = F.col("toxic") + 0.5, F.col("n") - F.col("toxic") + 0.5
    odds = F.log(a / (F.lit(toxic + 1.0) - F.col("toxic"))) - F.log(b / (F.lit(clean + 1.0) - F.col("n") + F.col("toxic")))
    # Few words pass: each must stand in MIN_TEXTS texts of a sample of bounded size.
    rows = (sample.select("text", "toxic").mapInArrow(count, "word long, toxic long, n long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
            .filter(F.col("n") >= MIN_TEXTS).withColumn("odds", odds)
            .filter((F.col("odds") >= MIN_LOG_ODDS) & (F.col("odds") / F.sqrt(1 / a + 1 / b) >= MIN_Z)).collect())
    return {r["word"]: float(r["odds"]) for r in rows}


def features(texts: list[str | None], lexicon: dict[int, float]) -> np.ndarray:
    """One row of FEATURES for each text; all zero for a null or empty one."""
    w = Words(texts)
    keys = np.array(sorted(lexicon), np.int64)
    weights = np.array([lexicon[k] for k in keys.tolist()])
    h = w.hash.view(np.int64)
    place = np.minimum(np.searchsorted(keys, h), max(0, len(keys) - 1))
    hit = keys[place] == h if len(keys) else np.zeros(len(h), bool)
    weight = np.where(hit, weights[place], 0.0) if len(keys) else np.zeros(len(h))
    person = np.isin(h, np.array([_hash_of(x) for x in SECOND_PERSON], np.uint64).view(np.int64))
    text = np.repeat(np.arange(len(texts)), np.diff(w.marks))
    near = np.zeros(len(h), bool)
    for d in range(1, NEAR_WORDS + 1):
        same = text[d:] == text[:-d]
        near[d:] |= person[:-d] & same
        near[:-d] |= person[d:] & same
    by_word = lambda x: np.bincount(text, x, len(texts))
    ends = np.append(w.starts, len(w.flat))
    chars = np.maximum(1, np.diff(ends) - 1)
    by_char = lambda x: np.diff(np.append(0, np.cumsum(x))[ends])
    words, letters = by_word(np.ones(len(h))), np.maximum(1, by_word(w.letters))
    n = np.maximum(1, words)
    hits = by_word(hit)
    return np.column_stack([
        1000 * hits / n, hits, 1000 * by_word(weight) / n, by_word(hit & near), by_word(person) / n,
        by_word(w.capitals) / letters, by_word((w.capitals == w.letters) & (w.letters > 2)) / n,
        by_char(w.kinds == 4) / chars, by_char(w.flat == 33) / chars,
        by_word((w.disguises > 0) & (w.letters > 1)) / n, np.log1p(words)])


def with_features(docs: DataFrame, lexicon: dict[int, float]) -> DataFrame:
    """Replace ``text`` by ``features``; all other columns stay."""
    others = [c for c in docs.columns if c not in ("text", "features")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            x = features(batch.column("text").to_pylist(), lexicon)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(x.tolist(), pa.list_(pa.float64()))],
                                             names=[*others, "features"])

    schema = docs.select(*others).withColumn("features", F.array(F.lit(0.0))).schema
    return docs.select(*others, "text").mapInArrow(compute, schema)


def _sampled(labels: DataFrame, rows: int, salt: int) -> DataFrame:
    """About ``rows`` labels, chosen by a hash of the document id."""
    total = max(1, labels.count())
    share = min(1.0, rows / total)
    return labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 20)) < int(share * (1 << 20)))


def train(docs: DataFrame, labels: DataFrame, lexicon_rows: int = LEXICON_ROWS,
          training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Three quarters of the labelled documents give the lexicon, the others the
    trees and the calibration, each from a sample of about the given size.  The
    calibration sees only a fifth that the trees were not fitted on, unless that
    holds one class only.  A document labelled twice counts as toxic if one label says so.  With one
    class only, every score is its share.
    """
    known = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).dropna()
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    part = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(4))
    # Both samples have a bounded number of ids, so they travel to the documents.
    first = docs.join(F.broadcast(_sampled(known.filter(part > 0), lexicon_rows, 1)), "doc_id")
    lexicon = _lexicon(first)
    second = docs.join(F.broadcast(_sampled(known.filter(part == 0), training_rows, 2)), "doc_id")
    rows = stored(with_features(second.select("doc_id", "text", "toxic"), lexicon), "toxicity-features")
    count, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = toxic / count if count else 0.0
    if not 0 < toxic < count:
        return ToxicityModel(lexicon, None, None, prior)
    fifth = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(5))
    vectors = rows.select("doc_id", "toxic", array_to_vector("features").alias("x")).coalesce(4)
    trees = GBTClassifier(featuresCol="x", labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=1,
                          subsamplingRate=0.8).fit(vectors.filter(fifth > 0))
    margin = vector_to_array("probability")[1].alias("p")
    unseen = vectors.filter(fifth == 0)
    if unseen.select("toxic").distinct().count() < 2:
        unseen = vectors
    calibration = IsotonicRegression(featuresCol="p", labelCol="toxic").fit(
        trees.transform(unseen).select(margin, F.col("toxic").cast("double").alias("toxic")))
    return ToxicityModel(lexicon, trees, calibration, prior)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``toxicity``, from 0 to 1; only ``text`` decides.

    Null and empty texts get the score of a text without words.  Other
    columns stay, except one named ``toxicity``.
    """
    docs = docs.drop("toxicity")
    names = [*(c for c in docs.columns if c != "text"), "toxicity"]
    rows = with_features(set_apart(docs, "text"), model.lexicon)
    if model.trees is None or model.calibration is None:
        return rows.drop("features").withColumn("toxicity", F.lit(float(model.prior))).toDF(*names)
    kept = [c for c in rows.columns if c != "features"]
    scored = model.trees.transform(rows.withColumn("x", array_to_vector("features")))
    scored = scored.select(*kept, vector_to_array("probability")[1].alias("p"))
    value = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    return model.calibration.transform(scored).select(*(F.col(f"`{c}`") for c in kept), value).toDF(*names)
