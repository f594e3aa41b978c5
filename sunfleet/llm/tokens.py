"""Token ids of whole texts with a stored public tokenizer."""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sunfleet.llm.common import ragged

# A word with marks at its end: both are tokens of their own, so they are looked up apart.
# An apostrophe is no such mark, since it can begin an ending such as 's.
CLOSING = r"(\pL)([!-&(-/:-@\[-`{-~]+)( |$)"


def tokenizer_path(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file: ``path``, or ``name`` in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON text, which travels to the executors inside the function."""
    with open(tokenizer_path(path), encoding="utf-8") as file:
        return file.read()


@cache
def text_encoder(model: str) -> TextEncoder:
    """One encoder for each Python worker, so that later tasks know the words of earlier ones."""
    return TextEncoder(model)


class TextEncoder:
    """Encodes texts, remembering the ids of pieces between blanks.

    A tokenizer that drops white space gives a text the same ids as its
    pieces, so each distinct piece is encoded once.  Other tokenizers encode
    whole texts.  What is remembered is bounded by ``limit`` pieces.
    """

    def __init__(self, model: str, limit: int = 800_000):
        # Every core has a Spark task already, and each of the tokenizer's own threads would hold on to memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(model)
        self.limit = limit
        a, b, both, upper, stop, word = self._plain(["a", "b", " a b", "A", ".", "a."])
        self.by_piece = both == a + b and word == a + stop
        self.lowers = upper == a
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.flat = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        ids = self._plain(pieces)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        self.codes.update(zip(pieces, range(len(self.codes), len(self.codes) + len(ids)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate([self.flat, flat])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and the number of ids of each text."""
        texts = pc.fill_null(texts, "")
        # Texts that spell out a special token are encoded whole, with the others of their batch.  So are those
        # with a capital I with a dot: it becomes two small characters, and marks after it belong to its word.
        whole = [*self.special, "\u0130"]
        if not self.by_piece or any(pc.any(pc.match_substring(texts, t, ignore_case=True)).as_py() for t in whole):
            ids = self._plain(texts.to_pylist())
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())), counts
        if len(self.codes) > self.limit:
            self._forget()
        texts = pc.replace_substring(texts, "\n", " ")
        if self.lowers:
            texts = pc.utf8_lower(texts)
        texts = pc.replace_substring_regex(texts, CLOSING, r"\1 \2\3")
        pieces = pc.split_pattern(texts, " ")
        sizes = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
        distinct = pieces.flatten().dictionary_encode()
        words = distinct.dictionary.to_pylist()
        if fresh := [w for w in words if w not in self.codes]:
            self._learn(fresh)
        code = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        code = code[distinct.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[code]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        marks = np.concatenate([[0], np.cumsum(sizes)])
        return self.flat[ragged(self.starts[code], lengths)], np.diff(ends[marks])
