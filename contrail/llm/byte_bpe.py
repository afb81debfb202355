"""Byte-level BPE by tree reduction: halves are encoded apart and joined by re-encoding around the seam."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from contrail.session import ship_package
from contrail.sources.tables import table_path

RANKS = "byte_bpe_multi_50k.tiktoken"
# How a text is split before merging; merges never cross these matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 8
NO_RANK = 1 << 32
# Entries kept before a worker's memo starts anew; about 150 MB.
MEMO_CHUNKS = 700_000


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


CHUNKS = re.compile(r" *[^ ]+| +")


class Chunks(dict):
    """What ``learn`` gives for each key, remembered."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.learn(key)
        return value


class BytePairCodec:
    """Encodes and decodes whole texts with a table of token ranks.

    A valid encoding is one whose neighbouring tokens are each what their joint bytes encode to. So two
    encodings join into a valid one as soon as a re-encoded window around the seam keeps the tokens at
    its outer edges: nothing outside the window can change. Joining is associative, and a text's tree can
    be cut anywhere.
    """

    def __init__(self, ranks: dict[bytes, int], memo_chunks: int = MEMO_CHUNKS):
        self.ranks = ranks
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self.decimals = [str(rank).encode() for rank in range(len(self.tokens))]
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.memo_chunks = memo_chunks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.merged: dict[bytes, tuple[bytes, ...]] = {}
        self.chunks = Chunks(self._learn)

    def merge(self, data: bytes) -> tuple[bytes, ...]:
        """The tokens of a short byte string: the pair of lowest rank merges first, the leftmost of equals."""
        if (known := self.merged.get(data)) is not None:
            return known
        parts, rank = [data[i : i + 1] for i in range(len(data))], self.ranks.get
        found = [rank(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while found and (lowest := min(found)) < NO_RANK:
            at = found.index(lowest)
            token = parts[at] = parts[at] + parts.pop(at + 1)
            del found[at]
            if at:
                found[at - 1] = rank(parts[at - 1] + token, NO_RANK)
            if at < len(found):
                found[at] = rank(token + parts[at + 1], NO_RANK)
        tokens = tuple(parts)
        if len(data) <= 2 * LEAF_BYTES:
            self.merged[data] = tokens
        return tokens

    def join(self, left: tuple[bytes, ...], right: tuple[bytes, ...]) -> tuple[bytes, ...]:
        """The tokens of both sides' bytes together."""
        width = 1
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            window = self.merge(b"".join(left[a:] + right[:b]))
            if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:a] + window + right[b:]
            width *= 2

    def reduce(self, data: bytes) -> tuple[bytes, ...]:
        """The tokens of ``data``, from those of its halves."""
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def _learn(self, chunk: str) -> bytes:
        """Ids of a chunk, as little-endian unsigned 32-bit integers; a match that is a token stays whole."""
        matches = self.split(chunk)
        if len(matches) > 1:
            return b"".join([self.chunks[match] for match in matches])
        data = chunk.encode()
        return self.packed.get(data) or b"".join([self.packed[token] for token in self.reduce(data)])

    def encode(self, text: str) -> np.ndarray:
        """The text's ids. No match of the split pattern has a blank after another character, so texts are cut there."""
        for memo in (self.chunks, self.merged):
            if len(memo) > self.memo_chunks:
                memo.clear()
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, CHUNKS.findall(text))), "<u4")

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``: each token's own, one after the other."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def byte_codec(path: str) -> BytePairCodec:
    """The worker's codec for the rank file at ``path``, kept from task to task."""
    with open(path, "rb") as file:
        return BytePairCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def _digests(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    codec = byte_codec(path)
    for batch in batches:
        counts, encoded, decoded = [], [], []
        for text in batch.column(1):
            ids = codec.encode(text.as_py() or "").tolist()
            counts.append(len(ids))
            encoded.append(hashlib.sha256(b",".join(map(codec.decimals.__getitem__, ids))).hexdigest())
            decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
        columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_texts(df: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each row; ``df`` needs ``doc_id`` and ``text``, a null text has no ids."""
    ship_package(df.sparkSession)

    def encoded(batches):
        codec = byte_codec(ranks)
        for batch in batches:
            ids = pa.array([codec.encode(text.as_py() or "").astype(np.int32) for text in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return df.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_texts(df: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``text`` of each row's ``ids``; null ids give an empty text."""
    ship_package(df.sparkSession)

    def decoded(batches):
        codec = byte_codec(ranks)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or []).decode(errors="replace") for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return df.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def token_digests(df: DataFrame, ranks: str) -> DataFrame:
    """Token count of each text, with digests of its ids and of the bytes they decode to.

    ``df`` needs ``doc_id`` and ``text``; other columns are ignored, repeated rows stay, a null text counts as
    empty and an empty table gives no rows.
    """
    ship_package(df.sparkSession)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return df.select("doc_id", "text").mapInArrow(partial(_digests, path=ranks), schema)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests that show a change of tokenizer or of text."""
    return token_digests(spark.read.parquet(table_path(base_dir, "documents")), ranks_path())
