"""Token ids of whole texts, with a memory of the words seen before."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_TYPE = np.dtype("<u4")
# Encoded words that one Python worker keeps (about 150 MB), and the longest that is kept.
KEPT_WORDS = 1_000_000
KEPT_LENGTH = 64
# Characters of texts split into words at a time.
SLICE = 1 << 20
# A word of composed Latin letters, with any punctuation behind it but apostrophes
# (which may split the letters).
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Encodes texts with a lower-casing tokenizer file whose tokens never span a space.

    Such a vocabulary drops white space before merging, so the ids of a text
    are those of its space-separated words in a row.  Words repeat, so most of
    them are looked up.  New words of plain Latin letters are merged in one
    long call, as the file's normaliser and splitting pattern would only
    lower-case them and part them from the punctuation behind.
    """

    _loaded: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {"": b""}

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """The tokenizer of ``path``; one per Python process, so later tasks find its words."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    @staticmethod
    def _ids(tokenizer, text: str) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, dtype=ID_TYPE)

    def _learn(self, words: list[str]) -> None:
        plain = []
        for word in words:
            match = _PLAIN.fullmatch(word)
            if match:
                plain.append((word, match[1].lower(), match[2]))
            else:
                self.known[word] = self._ids(self.tokenizer, word).tobytes()
        self._merge(list({w for _, w, _ in plain}.difference(self.known)))
        for mark in {mark for _, _, mark in plain}.difference(self.known):
            self.known[mark] = self._ids(self.tokenizer, mark).tobytes()
        self.known.update([(word, self.known[letters] + self.known[mark]) for word, letters, mark in plain])

    def _merge(self, words: list[str]) -> None:
        """Learn words of lower-case letters; each ends with the only word-end token it has."""
        if words:
            ids = self._ids(self.merges, " ".join(words))
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ID_TYPE.itemsize).tolist()
            raw = ids.tobytes()
            self.known.update(zip(words, [raw[i:j] for i, j in zip([0, *ends], ends)], strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = list(set().union(*split).difference(self.known))
        self._learn(new)
        encoded = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if len(self.known) > KEPT_WORDS:
            self.known = {"": b""}
        else:
            for word in new:
                if len(word) > KEPT_LENGTH:
                    self.known.pop(word)
        return encoded

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """Like :meth:`encode`, holding the words of a bounded part of ``texts`` at a time."""
        part, size = [], 0
        for text in texts:
            part.append(text)
            size += len(text or "")
            if size >= SLICE:
                yield from self.encode(part)
                part, size = [], 0
        yield from self.encode(part)


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def with_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of token ids of ``text``."""

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        encoded = WordTokenizer.load(tokenizer).encode_all(texts.tolist())
        return pd.Series([len(ids) // ID_TYPE.itemsize for ids in encoded], dtype="int64")

    return docs.withColumn("n_tokens", count("text"))
