"""Spelling variants: words one edit apart, grouped under their most frequent form.

Words are cut in half.  Of two words that are one edit apart, one half of the
first stands unchanged at the same end of the second, so words meet in the
partition of that half.  There an index of all suffixes finds the words that end
with the half and extends it over the other half with one edit.  A second index,
of the words read backwards, serves the halves at the front.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunfleet.llm.common import ragged, stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Words in one index (each word stands in about four), and words looked up at once.
INDEXED, LOOKED_UP = 200_000, 10_000


def word_occurrences(docs: DataFrame, *keep: str) -> DataFrame:
    """Every run of letters in ``text`` as a ``word`` with A-Z in lower case, beside the columns to ``keep``."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", capitals, capitals.lower()), F.lit(f"({LETTERS})"), F.lit(1))
    return docs.select(*keep, F.explode(runs).alias("word"))


def vocabulary(occurrences: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Distinct words with how often they occur (``n``), without short and rare ones."""
    return (occurrences.filter(F.char_length("word") >= least_length).groupBy("word")
            .agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))


class SuffixIndex:
    """All suffixes of ``words`` (sorted, distinct) in order, each with the letter before it.

    The suffixes that begin with one string are an interval of ranks.  Putting a
    letter before the string leads to another interval, found by counting how
    often that letter stands before lower suffixes.
    """

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(self.lengths + 1) - 1  # of each word in the text, where its end mark is
        points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4")
        letters, self.text = np.unique(points, return_inverse=True)  # the end mark is 0
        self.letters, n = len(letters), len(points)
        # Suffix ranks by doubling; each word's end mark has a rank of its own.
        rank = self.text + len(words)
        rank[self.ends] = np.arange(len(words))
        step = 1
        while True:
            after = np.zeros(n, np.int64)
            after[:-step] = rank[step:] + 1
            key = rank * (2 * n + 2) + after
            order = np.argsort(key, kind="stable")
            changes = np.append(False, np.diff(key[order]) != 0)
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(changes)
            if rank[order[-1]] == n - 1:
                break
            step *= 2
        self.before = self.text[order - 1]
        self.sorted = np.sort(self.before * (n + 1) + np.arange(n))
        # The words in the order of the suffixes that are whole words.
        self.whole = np.searchsorted(self.ends, order[self.before == 0])

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after putting each letter before its string."""
        base = letter * (len(self.before) + 1)
        return np.searchsorted(self.sorted, base + low), np.searchsorted(self.sorted, base + high)

    def _branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position of the interval, letter) for the letters that can stand before each interval."""
        size = high - low
        few = np.flatnonzero(size <= self.letters)
        many = np.flatnonzero(size > self.letters)
        seen = np.unique(np.repeat(few, size[few]) * self.letters + self.before[ragged(low[few], size[few])])
        every = (many[:, None] * self.letters + np.arange(self.letters)).ravel()
        both = np.concatenate([seen, every])
        both = both[both % self.letters > 0]
        return both // self.letters, both % self.letters

    def one_edit(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word, other word) one edit apart whose last ``exact`` letters agree."""
        word, left = asked, self.lengths[asked]
        low, high = np.zeros(len(word), np.int64), np.full(len(word), len(self.lengths))
        for done in range(int(exact.max(initial=0))):
            more = np.flatnonzero(exact > done)
            letter = self.text[self.ends[word[more]] - 1 - done]
            low[more], high[more] = self.extend(letter, low[more], high[more])
        left = left - exact
        state, edited, found = (word, left, low, high), [], []
        while len(state[0]) or edited:
            word, left, low, high = state
            at, letter = self._branches(low, high)
            a, b = self.extend(letter, low[at], high[at])
            added = word[at], left[at], a, b
            expected = self.text[self.ends[word[at]] - self.lengths[word[at]] + left[at] - 1]
            other = (left[at] > 0) & (letter != expected)
            replaced = word[at][other], left[at][other] - 1, a[other], b[other]
            inside = left > 0
            missing = word[inside], left[inside] - 1, low[inside], high[inside]
            state = self._matched(word[inside], left[inside], low[inside], high[inside])
            pool = [np.concatenate(x) for x in zip(added, replaced, missing, *edited, strict=True)]
            complete = pool[1] == 0
            first, last = self.extend(np.zeros(int(complete.sum()), np.int64), pool[2][complete], pool[3][complete])
            hit = last > first
            found.append(np.stack([pool[0][complete][hit], self.whole[first[hit]]]))
            rest = self._matched(*(x[~complete] for x in pool))
            edited = [rest] if len(rest[0]) else []
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pairs[0], pairs[1]

    def _matched(self, word: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
        """Read the next letter of each word as it is; what leads nowhere goes."""
        letter = self.text[self.ends[word] - self.lengths[word] + left - 1]
        low, high = self.extend(letter, low, high)
        on = high > low
        return word[on], left[on] - 1, low[on], high[on]

    def same_start(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the first ``length`` letters of both words agree."""
        starts = self.ends - self.lengths
        # A word shorter than that runs into its end mark, which no letter equals.
        differ = self.text[ragged(starts[a], length)] != self.text[ragged(starts[b], length)]
        return np.bincount(np.repeat(np.arange(len(a)), length), differ, len(a)) == 0


NEAR = "word string, n_near long, near string, near_n long"


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n; distinct) with words one edit away: how many, and the most frequent.

    An edit inserts, deletes or replaces one code point.  Ties go to the word
    that comes first in code-point order.
    """
    words = words.select("word", "n")
    length = F.char_length("word")
    # The unchanged half is as long as this for a word of the same length, or one more or less.
    halves = [F.array_distinct(F.transform(F.array(length, length - 1, length + 1), half))
              for half in (lambda n: F.floor(n / 2), lambda n: F.ceil(n / 2))]
    sides = [words.select(F.lit(bool(front)).alias("front"), "word", "n",
                          F.posexplode(halves[1 - front]).alias("other", "size"))
             for front in (1, 0)]
    met = [side.withColumn("half", F.left("word", F.col("size")) if k == 0 else F.right("word", F.col("size")))
           for k, side in enumerate(sides)]
    spread = 1 + 4 * words.count() // INDEXED
    parts = max(spread, words.sparkSession.sparkContext.defaultParallelism)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [batch for batch in batches if batch.num_rows]
        if not received:
            return
        rows = pa.Table.from_batches(received).to_pandas()
        for front, group in rows.groupby("front"):
            group = group.assign(key=group["word"].str[::-1] if front else group["word"])
            group = group.groupby("key", as_index=False).agg({"word": "first", "n": "first", "asks": "max"})
            index = SuffixIndex(group["key"].tolist())
            name, count = group["word"].to_numpy(), group["n"].to_numpy()
            order = np.empty(len(name), np.int64)
            order[np.lexsort((name, -count))] = np.arange(len(name))
            asking = np.flatnonzero(group["asks"].to_numpy())
            for begin in range(0, len(asking), LOOKED_UP):
                asked = asking[begin:begin + LOOKED_UP]
                size = index.lengths[asked]
                word, near = index.one_edit(asked, size // 2 if front else size - size // 2)
                if front:  # leave what the other half finds as well
                    size = index.lengths[word]
                    new = ~index.same_start(word, near, size - size // 2)
                    word, near = word[new], near[new]
                by = np.lexsort((order[near], word))
                word, near = word[by], near[by]
                heads = np.flatnonzero(np.append(True, np.diff(word) != 0)) if len(word) else np.zeros(0, np.int64)
                yield pa.record_batch([pa.array(name[word[heads]], pa.string()), pa.array(np.diff(np.append(heads, len(word)))),
                                       pa.array(name[near[heads]], pa.string()), pa.array(count[near[heads]])],
                                      names=["word", "n_near", "near", "near_n"])

    dealt = met[0].unionByName(met[1]).repartition(parts, "front", "half")
    found = dealt.select("front", "word", "n", (F.col("other") == 0).alias("asks")).mapInArrow(search, NEAR)
    best = F.struct(-F.col("near_n"), F.col("near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min_by(F.struct("near", "near_n"), best).alias("_b"))
            .select("word", "n_near", "_b.*"))


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each of ``words`` (word, n; distinct) with its more usual ``form`` and the ``root`` of its group.

    A word's form is the most frequent word one edit away, if that occurs at
    least ``ratio`` times as often; else null.  Its root is where the forms lead,
    itself if it has none.  ``ratio`` must be above 1, so forms never go in
    circles.  Null words are left out.
    """
    words = stored(words.filter(F.col("word").isNotNull()).select("word", "n"), "vocabulary")
    usual = F.col("near_n") >= ratio * F.col("n")
    known = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    # Every round follows twice as many forms at once.
    roots = known.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        jumped = stored(roots.join(onward, "root", "left")
                        .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        roots = jumped.select("word", "root")
        if jumped.filter("moved").isEmpty():
            break
    return (known.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
