"""Language identification of whole documents, also where they mix languages.

The script of a word narrows the languages it may belong to.  Letter trigrams
score it under each of them, and a Viterbi pass with a penalty for switching
labels spans of words.  The language with the most letters is the document's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunfleet.llm.common import set_apart, text_slices
from sunfleet.llm.letters import N_SCRIPTS, code_points, script_table

BUCKETS = 1 << 16
SAMPLE_PER_LANGUAGE = 1500
# Rows ranked together when the sample is drawn.
RANKED = 500
SWITCH_PENALTY = 12.0
# A script belongs to a language when it makes up this share of its letters.
SCRIPT_SHARE = 0.01
UNDETERMINED = "und"
# Below this score no language explains the text.
MIN_SCORE = 0.3


@dataclass
class LanguageModel:
    """Scores of hashed trigrams and the scripts of each language."""
    languages: list[str]
    scores: np.ndarray  # (BUCKETS, languages)
    scripts: np.ndarray  # (N_SCRIPTS, languages)


def letter_grams(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """For every letter its trigram bucket, script, word-start mark and text number."""
    flat, starts = code_points([t.lower() if t else t for t in texts])
    script = script_table()[flat]
    at = np.flatnonzero(script)
    kept = np.where(script > 0, flat, 0).astype(np.uint32)
    padded = np.concatenate([[0], kept, [0]]).astype(np.uint32)
    mixed = (padded[at] * np.uint32(0x9E3779B1)) ^ (padded[at + 1] * np.uint32(0x85EBCA6B)) ^ (
        padded[at + 2] * np.uint32(0xC2B2AE35))
    gram = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    return gram, script[at], padded[at] == 0, np.searchsorted(starts, at, side="right") - 1


def smallest_hashes(labelled: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` different texts of each language, chosen by their hash.

    The number of a language's different texts first tells which hashes can be
    among the smallest, so that few texts are sorted.  Copies count once and are
    dropped before the shuffle.  Ranks are taken in groups small enough for Spark
    to cut them before the shuffle.
    """
    hashed = labelled.dropna().withColumn("hash", F.xxhash64("text"))
    # One row for each language, of which the model on the driver holds far more.
    counts = F.broadcast(hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")))
    share = F.shiftrightunsigned("hash", 32) / F.lit(float(1 << 32))
    groups = math.ceil(per_language / RANKED)
    near = (hashed.join(counts, "lang").filter(share * F.col("texts") <= 2 * per_language)
            .select("text", "lang", "hash").distinct()
            .withColumn("group", F.pmod("hash", F.lit(groups))))
    order = Window.partitionBy("lang", "group").orderBy(F.shiftrightunsigned("hash", 32))
    ranked = near.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= per_language // groups).select("text", "lang")


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (text, lang): at most ``per_language`` different texts of each
    language, about those with the smallest hash.  Rows without text or language are ignored."""
    sample = smallest_hashes(labelled.select("text", "lang"), per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            gram, script, _, text = letter_grams(batch.column("text").to_pylist())
            langs, code = np.unique(np.asarray(batch.column("lang").to_pylist(), object), return_inverse=True)
            for kind, value, width in (("gram", gram, BUCKETS), ("script", script, N_SCRIPTS)):
                key, n = np.unique(code[text] * width + value, return_counts=True)
                yield pa.record_batch({"kind": pa.array([kind] * len(key), pa.string()),
                                       "lang": pa.array(langs[key // width].tolist(), pa.string()),
                                       "value": pa.array(key % width, pa.int64()), "n": pa.array(n, pa.int64())})

    # At most BUCKETS + N_SCRIPTS rows for each language, however many texts there are.
    counts = (sample.mapInArrow(count, "kind string, lang string, value long, n long")
              .groupBy("kind", "lang", "value").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = {}
    for kind, width in (("gram", BUCKETS), ("script", N_SCRIPTS)):
        rows = counts[counts["kind"] == kind]
        table[kind] = np.zeros((width, len(languages)))
        table[kind][rows["value"].to_numpy(int), np.searchsorted(languages, rows["lang"])] = rows["n"]
    grams = table["gram"]
    seen = max(1, int((grams.sum(1) > 0).sum()))
    scores = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * seen))
    scores -= scores.mean(1, keepdims=True) if languages else 0
    scores[grams.sum(1) == 0] = 0
    scripts = table["script"] >= SCRIPT_SHARE * np.maximum(1, table["script"].sum(0))
    return LanguageModel(languages, scores.astype(np.float32), scripts)


def label_words(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word when every switch between words costs ``penalty``."""
    base = int(scores.sum(0).argmax())
    gain = np.cumsum(scores - scores[:, [base]], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    # No stretch of words is worth a switch, nor are a beginning and an end that do without the base language.
    ends = max(gain.max(), 0) + max((gain[-1] - gain).max(), 0)
    if (gain - lowest).max() <= penalty and ends <= penalty:
        return np.full(len(scores), base)
    best, back = scores[0].astype(float), np.zeros(scores.shape, np.int64)
    own = np.arange(scores.shape[1])
    for k in range(1, len(scores)):
        top = int(best.argmax())
        switch = best[top] - penalty
        back[k] = np.where(best >= switch, own, top)
        best = np.maximum(best, switch) + scores[k]
    labels = np.empty(len(scores), np.int64)
    labels[-1] = best.argmax()
    for k in range(len(scores) - 1, 0, -1):
        labels[k - 1] = back[k, labels[k]]
    return labels


def word_scores(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of all words, their letters, and the first word of each text (and the end)."""
    gram, script, start, text = letter_grams(texts)
    first = np.flatnonzero(start)
    if not len(first):
        return np.zeros((0, len(model.languages))), first, np.zeros(len(texts) + 1, np.int64)
    scores = np.add.reduceat(model.scores[gram], first, axis=0).astype(np.float64)
    allowed = model.scripts[script[first]]
    known = allowed.any(1)
    lowest = scores.min(1, keepdims=True) - SWITCH_PENALTY
    scores = np.where(allowed, scores, lowest) * known[:, None]
    return scores, np.diff(np.append(first, len(gram))), np.searchsorted(text[first], np.arange(len(texts) + 1))


def identify(model: LanguageModel, texts: list[str | None]) -> list[tuple[str, float, list[tuple[str, int]]]]:
    """Language, score and (language, words) spans of each text."""
    scores, letters, marks = word_scores(model, texts)
    out = []
    for a, b in zip(marks[:-1].tolist(), marks[1:].tolist(), strict=True):
        if a == b or not model.languages:
            out.append((UNDETERMINED, 0.0, []))
            continue
        labels = label_words(scores[a:b])
        share = np.bincount(labels, letters[a:b], len(model.languages)) / letters[a:b].sum()
        best = int(share.argmax())
        total = scores[a:b][labels == best].sum(0)
        sure = 1 / np.exp(np.clip(total - total[best], -50, 50)).sum()
        cuts = np.append(np.flatnonzero(np.append(True, labels[1:] != labels[:-1])), b - a)
        spans = [(model.languages[labels[i]], int(j - i)) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        out.append((model.languages[best], float(min(1.0, share[best] * sure)), spans))
    return out


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_spans`` to the documents.

    Every whole text is read; only ``text`` decides.  A null text, or one
    without a letter, is ``und`` with score 0 and no spans.  Columns of those
    names are replaced; all others stay.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_spans")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = identify(model, batch.column("text").to_pylist())
            spans = [[{"lang": lang, "words": n} for lang, n in x[2]] for x in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())])))],
                names=[*batch.schema.names, "lang_pred", "lang_score", "lang_spans"])

    added = "lang_pred string, lang_score double, lang_spans array<struct<lang: string, words: long>>"
    schema = docs.limit(0).selectExpr("*", *(f"cast(null as {x.split(' ', 1)[1]}) {x.split(' ', 1)[0]}"
                                             for x in added.replace(", lang_", "|lang_").split("|"))).schema
    return docs.mapInArrow(label, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language is known with at least ``min_score``, their columns unchanged."""
    rows = set_apart(docs, "text")
    found = predict(rows, model).filter((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= min_score))
    return found.select(*rows.columns).toDF(*docs.columns)
