"""Byte-pair encoding of documents that reuses the encodings of recurring passages.

A rolling hash over the bytes cuts a text where the bytes themselves say so, so that a passage
shared by many documents yields the same chunks in each. A worker encodes a chunk once and looks
it up afterwards. Cutting changes the tokens next to a cut; each join is therefore encoded anew,
from the last white space before it to the first one behind it, where both neighbours' tokens
are known to end. A stretch without white space grows over further chunks until it meets one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Average chunk: 2 ** CUT_BITS bytes.
CUT_BITS = 10
# The hash looks back over this many bytes.
ROLL = 32
# Encodings kept per worker, counted in characters of their chunks.
KEEP_CHARS = 48_000_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_HASH = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


class Encoder:
    """The tokenizer of a byte-level BPE vocabulary file (tokenizers' JSON format)."""

    def __init__(self, vocabulary: str):
        letters = _byte_letters()
        spec = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in piece): n for piece, n in spec["model"]["vocab"].items()
                 if piece not in self.special}
        self._bpe = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens=self.special)
        self.pieces = {n: p for p, n in ranks.items()} | {
            n: p.encode() for p, n in self.special.items()}
        self.sizes = np.zeros(max(self.pieces) + 1, np.int64)
        self.sizes[list(self.pieces)] = [len(p) for p in self.pieces.values()]
        self._known: dict[str, np.ndarray] = {}
        self._kept = 0

    def plain(self, text: str) -> np.ndarray:
        """Tokens of a text encoded in one go."""
        return np.array(self._bpe.encode(text, allowed_special="all"), np.int32)

    def _chunk(self, text: str) -> np.ndarray:
        ids = self._known.get(text)
        if ids is None:
            ids = self.plain(text)
            if self._kept + len(text) > KEEP_CHARS:
                self._known.clear()
                self._kept = 0
            self._known[text] = ids
            self._kept += len(text)
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Tokens of ``text``, put together from its chunks."""
        data = text.encode()
        cuts = chunk_cuts(data)
        if not len(cuts):
            return self._chunk(text)
        joins = self._joins(data, cuts)
        parts, at = [], 0
        bounds = [0, *cuts.tolist(), len(data)]
        chunk, ends, begin = -1, None, 0
        for low, high in [*joins, (len(data), len(data))]:
            # Chunk tokens between the last join and this one; a join may have swallowed chunks.
            if low > at:
                while bounds[chunk + 1] <= at:
                    chunk += 1
                    ends = None
                if ends is None:
                    begin = bounds[chunk]
                    ids = self._chunk(data[begin:bounds[chunk + 1]].decode())
                    ends = np.append(0, np.cumsum(self.sizes[ids])) + begin
                first, last = np.searchsorted(ends, [at, low])
                if ends[first] != at or ends[last] != low:
                    return self.plain(text)
                parts.append(ids[first:last])
            if high > low:
                parts.append(self.plain(data[low:high].decode()))
            at = high
        return np.concatenate(parts)

    def _joins(self, data: bytes, cuts: np.ndarray) -> list[tuple[int, int]]:
        """Stretches around the cuts that are encoded anew.

        They begin and end before a blank that follows a visible ASCII character. No token
        spans such a place, whatever surrounds it; special tokens hold no blank.
        """
        codes = np.frombuffer(data, np.uint8)
        safe = np.flatnonzero((codes[1:] == 32) & (codes[:-1] > 32) & (codes[:-1] < 127)) + 1
        safe = np.concatenate([[0], safe, [len(data)]])
        low = safe[np.searchsorted(safe, cuts, "right") - 1]
        high = safe[np.searchsorted(safe, cuts, "left")]
        joins: list[tuple[int, int]] = []
        for a, b in zip(low.tolist(), high.tolist()):
            if a == b:
                joins.append((a, a))
            elif joins and a < joins[-1][1]:
                joins[-1] = (joins[-1][0], max(b, joins[-1][1]))
            else:
                joins.append((a, b))
        return joins

    def decode(self, ids: np.ndarray) -> str:
        """Text of the tokens; bytes that form no character become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode(errors="replace")


def chunk_cuts(data: bytes) -> np.ndarray:
    """Places at which ``data`` is cut: where the hash of the last bytes ends in zeros, moved on
    to the next character."""
    if len(data) < 2 << CUT_BITS:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(data, np.uint8)
    rolled, step = _BYTE_HASH[codes], 1
    while step < ROLL:
        rolled = rolled[:-step] * np.uint32(pow(0x9E3779B1, step, 2**32)) + rolled[step:]
        step *= 2
    cuts = np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + ROLL
    for _ in range(3):
        cuts = cuts[cuts < len(data)]
        cuts = cuts + (codes[cuts] >> 6 == 2)
    return np.unique(cuts[cuts < len(data)])


@cache
def encoder(vocabulary: str) -> Encoder:
    """One encoder per worker and vocabulary, so that tasks share what was encoded before."""
    return Encoder(vocabulary)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encode_rows(vocabulary) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary.value)
        for batch in batches:
            texts = batch.column(1)
            # Some rows at a time: tokens take more room than their text.
            for start in range(0, batch.num_rows, 500):
                ids = [bpe.encode(t or "") for t in texts.slice(start, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, 500), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([bpe.decode(i) for i in ids], pa.string())],
                    ["row", "ids", "decoded"])
    return run


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(row, ids, decoded) for every row of ``docs`` (text and any other columns).

    ``row`` is the row without its text, ``ids`` the tokens of the whole text by the byte-level
    vocabulary at ``vocabulary_path`` and ``decoded`` the text those tokens give back. Strings of
    special tokens inside a text become those tokens. A null text counts as empty and has no
    tokens. Repeated rows stay; an empty table gives an empty result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(_encode_rows(vocabulary), schema)


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Number of tokens and digests of tokens and decoded text for each row of ``docs``."""
    return encode_documents(docs.select("doc_id", "text"), vocabulary_path).select(
        "row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document of the folder ``root``."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), vocabulary_file())
