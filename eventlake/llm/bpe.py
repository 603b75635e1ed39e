"""Encode texts to token ids with a published BPE vocabulary, and decode ids.

A text is normalized and cut into words as the tokenizer file says. Inside a
word, two neighbouring bytes that no vocabulary token holds side by side can
never be merged, so every such pair is a certain cut: the fragments between
cuts of a long word are encoded independently and their ids concatenated. Words
repeat all through a corpus, so each task keeps what it has encoded.

Null text counts as empty and gives no ids. Texts of any length are encoded
whole. Rows are independent: repeated rows give repeated results.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from operator import add

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from eventlake.tasks import ship_by_value

ship_by_value(__name__)

# Words whose ids a task keeps before it starts anew (about 200 bytes each).
KEPT_WORDS = 200_000
# Words of up to this many bytes are encoded in one piece, as looking for cuts would take longer than it saves.
SHORT_WORD = 64
# Rows whose results are handed on together.
PART = 500

# The word pattern of lower-case vocabularies, and what it comes to in texts that only hold Latin-1 characters.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_WORDS = re.compile(r"[a-zªµºß-öø-ÿ]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9²³¹¼-¾]|[^\t-\r \x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼-¾]+")

# Characters whose classes are the same in every recent Unicode version. Texts with others are cut into
# words by the tokenizers library, whose tables may be older than Python's.
SETTLED = re.compile(
    r"[\x00-\u0557\u0900-\u0bff\u1e00-\u206f\u20a0-\u20bf\u2100-\u2bff\u3000-\u9fff\uac00-\ud7a3\U0001f300-\U0001f64f]*+"
)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    symbol = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [symbol[b] for b in range(256)]


class _Words(dict):
    """Ids of words, as little-endian unsigned 32-bit integers; a missing word is encoded when asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


class BpeCodec:
    """Encoder and decoder for one byte-level BPE tokenizer file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        steps = spec["pre_tokenizer"]["pretokenizers"]
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.pattern = regex.compile(pattern)
        self.latin = LATIN_WORDS if pattern == WORDS else self.pattern
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.final = models.BPE(model["vocab"], merges, end_of_word_suffix=self.suffix)
        self.inner = models.BPE(model["vocab"], merges)
        self.symbols = {b: s for b, s in enumerate(byte_symbols())}
        self.joined = self._joined_pairs(model["vocab"])
        size = max([*model["vocab"].values(), *self.special.values()]) + 1
        self.tokens = np.full(size, "", dtype=object)
        for token, i in [*model["vocab"].items(), *self.special.items()]:
            self.tokens[i] = token
        self.words = _Words(self._encode_word)

    def _joined_pairs(self, vocab: dict[str, int]) -> set[str]:
        """Every two symbols that stand side by side inside some vocabulary token."""
        pairs: set[str] = set()
        for token in vocab:
            body = token[: -len(self.suffix)] if self.suffix and token.endswith(self.suffix) else token
            pairs.update(a + b for a, b in zip(body, body[1:]))
        return pairs

    def fragments(self, symbols: str) -> list[str]:
        """A word's symbols, cut at every pair that no token joins."""
        joined = self.joined
        pairs = list(map(add, symbols, symbols[1:]))
        if joined.issuperset(pairs):
            return [symbols]
        cuts = [i for i, pair in enumerate(pairs, 1) if pair not in joined]
        return [symbols[a:b] for a, b in zip([0, *cuts], [*cuts, len(symbols)])]

    def _encode_word(self, word: str) -> bytes:
        plain = word.isascii() and word.isprintable()  # such bytes stand for themselves
        symbols = word if plain else word.encode("utf-8").decode("latin-1").translate(self.symbols)
        if len(symbols) <= SHORT_WORD:
            return array("I", [t.id for t in self.final.tokenize(symbols)]).tobytes()
        *inner, last = self.fragments(symbols)
        ids = [t.id for part in inner for t in self.inner.tokenize(part)]
        ids += [t.id for t in self.final.tokenize(last)]
        return array("I", ids).tobytes()

    def split(self, text: str) -> list[str]:
        """The words of a text: NFC, lower case letter by letter, white space dropped."""
        if text.isascii():
            return self.latin.findall(text.lower())
        if not SETTLED.fullmatch(text):
            return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.pattern.findall(text)
        return self.latin.findall(text)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        known = self.words
        if self.special_pattern is None or "<" not in text:
            return b"".join(map(known.__getitem__, self.split(text)))
        out = []
        for i, part in enumerate(self.special_pattern.split(text)):
            if i % 2:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                out += map(known.__getitem__, self.split(part))
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids: their tokens, special ones included, with a space between."""
        return " ".join(self.tokens[ids].tolist())


def _parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The rows of all batches, a few at a time, so that the results of a whole batch aren't held at once."""
    for batch in batches:
        for a in range(0, len(batch), PART):
            yield batch.iloc[a : a + PART]


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the column ``ids`` (binary: little-endian unsigned 32-bit token ids) for each row's text.

    A column of the name ``ids`` that the input already has is replaced.
    """

    @F.pandas_udf(T.BinaryType())
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = BpeCodec(tokenizer_path)
        for texts in _parts(batches):
            yield pd.Series([bpe.encode(t or "") for t in texts], dtype=object)

    return docs.withColumn(ids, encoded(F.col(text)))


def round_trip(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """Add ``ids`` (an array of token ids) and ``decoded``, the text that they decode to, in one pass with one codec."""

    @F.pandas_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = BpeCodec(tokenizer_path)
        for texts in _parts(batches):
            found = [np.frombuffer(bpe.encode(t or ""), dtype="<i4") for t in texts]
            yield pd.DataFrame({"ids": found, "decoded": [bpe.decode(i) for i in found]}, dtype=object)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (ids, decoded)]
    rows = docs.select(*kept, both(F.col(text)).alias("_both"))
    return rows.select(*kept, F.col("_both.ids").alias(ids), F.col("_both.decoded").alias(decoded))


def decode_ids(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """Add the column ``text`` with the decoded text of the binary column ``ids`` (null: empty)."""

    @F.pandas_udf(T.StringType())
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = BpeCodec(tokenizer_path)
        for rows in _parts(batches):
            yield pd.Series([bpe.decode(np.frombuffer(r or b"", dtype="<u4")) for r in rows], dtype=object)

    return docs.withColumn(text, decoded(F.col(ids)))
