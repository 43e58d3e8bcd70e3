"""Byte-pair encoding and decoding with word ends, by batched merge rounds.

The tokenizer description is a JSON file of the ``tokenizers`` library: NFC and
lower-casing, words cut out by a pattern, byte-level symbols, and a suffix on
the last symbol of a word.

The distinct words of a batch lie in one flat array of symbol ids.  Every
round looks up all neighbouring pairs at once by binary search over the sorted
pair keys, takes each word's lowest-ranked pair, and merges all its
occurrences.  Words without a pair left drop out, so a round costs what is
still being merged.

Null and empty texts have no tokens; decoding no tokens gives the empty text.

Spark repeats a deterministic function wherever its result is used.  Those here are
marked as not deterministic, so each text is encoded and decoded once.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pieces between spaces that a worker remembers; beyond it, the memory starts anew.
REMEMBERED_PIECES = 150_000
#: Texts that are encoded or decoded at once.
TEXTS_AT_ONCE = 256
NO_PAIR = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Codec:
    """A tokenizer built from its JSON description."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        vocab = model["vocab"]
        end = model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], dtype=np.int64)
        self.last = np.array([vocab[s + end] for s in symbols], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.base = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.spaced = any(" " in t for t in self.special)
        self.forget()

    def forget(self) -> None:
        """Start the memory of pieces anew: a number for each, and where its tokens lie."""
        self.known: dict[str, int] = {"": 0}
        self.flat = np.empty(0, np.int32)
        self.ends = np.zeros(2, np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Remember the tokens of new pieces."""
        split = [self.split(p) for p in pieces]
        ids, size = self.merge(list(chain.from_iterable(split)))
        words = np.append(0, np.cumsum([len(own) for own in split]))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.flat = np.append(self.flat, ids)
        self.ends = np.append(self.ends, self.ends[-1] + np.append(0, np.cumsum(size))[words[1:]])

    def split(self, text: str) -> list[str]:
        """The words of a text in order; special tokens are words of their own."""
        parts = self.cut.split(text) if self.cut and "<" in text else [text]
        out: list[str] = []
        for part in parts:
            if part in self.special:
                out.append(part)
            else:  # capital sigma has one lower-case form here, wherever it stands
                out += self.words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one row, and how many each has."""
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        special = [k for k, w in enumerate(words) if w in self.special]
        raw = [w.encode() for w in words]
        for k in special:
            raw[k] = b"!"  # takes the place of the token's one symbol
        size = np.array([len(w) for w in raw], dtype=np.int64)
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        owner = np.repeat(np.arange(len(raw)), size)
        symbol = self.inner[data]
        ends = np.cumsum(size) - 1
        symbol[ends] = self.last[data[ends]]
        symbol[ends[np.array(special, dtype=np.int64)]] = [self.special[words[k]] for k in special]
        done_symbol, done_owner = [], []
        while len(symbol):
            key = symbol[:-1] * self.base + symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = (self.keys[at] == key) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(found, self.ranks[at], NO_PAIR), NO_PAIR)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            length = np.diff(np.append(first, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), length)
            live = lowest < NO_PAIR
            done_symbol.append(symbol[~live])
            done_owner.append(owner[~live])
            symbol, owner, hit = symbol[live], owner[live], np.flatnonzero((rank == lowest)[live])
            if not len(hit):
                break
            # In a run like "aaa" pairs overlap: from the left, every second one merges.
            opens = np.append(True, np.diff(hit) != 1)
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0]
            symbol[hit] = self.merged[rank[live][hit]]
            keep = np.ones(len(symbol), dtype=bool)
            keep[hit + 1] = False
            symbol, owner = symbol[keep], owner[keep]
        owner = np.concatenate(done_owner)
        flat = np.concatenate(done_symbol)[np.argsort(owner, kind="stable")].astype(np.int32)
        return flat, np.bincount(owner, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one row, and where each text's begin and end.

        No word reaches over a space, so pieces between spaces are encoded once and looked up after.
        """
        split = [[t] if self.spaced else t.split(" ") for t in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        if new := list(set(chain.from_iterable(split)).difference(self.known)):
            self.learn(new)
        size = np.array([len(pieces) for pieces in split], dtype=np.int64)
        number = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=size.sum())
        start, count = self.ends[number], self.ends[number + 1] - self.ends[number]
        before = np.append(0, np.cumsum(count))
        ids = self.flat[np.repeat(start - before[:-1], count) + np.arange(before[-1])]
        return ids, before[np.append(0, np.cumsum(size))]

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, word ends included, joined by single spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(description: str) -> Codec:
    """One codec for each description and worker."""
    return Codec(description)


def read_description(path: str) -> str:
    """The tokenizer's JSON file; of a fixed size whatever the corpus, so it can be sent to every worker."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoded(own: Codec, column: pa.Array) -> pa.Array:
    found = [pa.array([], pa.list_(pa.int32()))]
    for at in range(0, len(column), TEXTS_AT_ONCE):
        ids, ends = own.encode([t or "" for t in column[at : at + TEXTS_AT_ONCE].to_pylist()])
        found.append(pa.ListArray.from_arrays(ends.astype(np.int32), ids))
    return pa.concat_arrays(found)


def decoded(own: Codec, column: pa.Array) -> pa.Array:
    found = [pa.array([], pa.string())]
    for at in range(0, len(column), TEXTS_AT_ONCE):
        some = column[at : at + TEXTS_AT_ONCE]
        ids = some.flatten().to_numpy(zero_copy_only=False).tolist()
        ends = [0, *np.cumsum(pc.fill_null(pc.list_value_length(some), 0).to_numpy(zero_copy_only=False)).tolist()]
        found.append(pa.array([own.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string()))
    return pa.concat_arrays(found)


def applied(df: DataFrame, column: str, kind: str, tokenizer: str, body: Callable[[Codec, pa.Array], pa.Array]) -> Column:
    """``body`` of a column, with the tokenizer at hand on every worker."""
    sent = df.sparkSession.sparkContext.broadcast(read_description(tokenizer))

    def called(values: pa.Array) -> pa.Array:
        return body(codec(sent.value), values)

    return F.arrow_udf(called, kind).asNondeterministic()(F.col(column))


def encode(df: DataFrame, text: str, ids: str, tokenizer: str) -> DataFrame:
    """``df`` with the token ids of column ``text`` as array column ``ids``.

    A column already called ``ids`` is replaced.
    """
    return df.withColumn(ids, applied(df, text, "array<int>", tokenizer, encoded))


def decode(df: DataFrame, ids: str, text: str, tokenizer: str) -> DataFrame:
    """``df`` with the text of the token ids in array column ``ids`` as column ``text``.

    Null ids decode to the empty text; an id outside the vocabulary is an error.
    """
    return df.withColumn(text, applied(df, ids, "string", tokenizer, decoded))


def round_trip(df: DataFrame, text: str, ids: str, back: str, tokenizer: str) -> DataFrame:
    """``df`` with the token ids of column ``text`` and the text that they decode to, from one worker for both."""
    def both(own: Codec, column: pa.Array) -> pa.Array:
        found = encoded(own, column)
        return pa.StructArray.from_arrays([found, decoded(own, found)], ["ids", "back"])

    found = df.withColumn("_both", applied(df, text, "struct<ids:array<int>,back:string>", tokenizer, both))
    return found.withColumns({ids: F.col("_both.ids"), back: F.col("_both.back")}).drop("_both")


def tokenized_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its token ids, and digests of the ids and of the text decoded from them."""
    texts = documents.select("doc_id", F.col("text").alias("body"))
    both = round_trip(texts, "body", "ids", "decoded", tokenizer)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the vocabulary is ``word_bpe_49k.json`` in TOKENIZER_DIR by default."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenized_documents(spark.read.parquet(f"{tables}/documents.parquet"), path)
