"""Byte-level BPE encoding and decoding through a sentencepiece model.

A rank file lists byte strings in the order in which they were merged. The model
is written straight from it: every byte becomes a printable character, each
vocabulary entry a piece whose score is its negative rank, and the normaliser
leaves text alone. Encoding splits a text by the tokenizer's pattern and encodes
each part by itself; decoding maps the pieces back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.catalog import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Parts of text whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED = 500_000

#: Byte b stands for character U+0100 + b: printable, and never white space.
TO_CHARS = {b: chr(0x100 + b) for b in range(256)}


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field: a varint, a 32-bit float or a length and bytes."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


def model_bytes(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks.

    The unknown piece that the library asks for comes last; as every byte is in
    the vocabulary, it is never used.
    """
    pieces = [
        _field(1, _field(1, entry.decode("latin-1").translate(TO_CHARS).encode()) + _field(2, float(-rank)) + _field(3, 1))
        for rank, entry in enumerate(vocabulary)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(vocabulary) + 1) + _field(40, len(vocabulary))  # BPE, size, unknown id
    plain = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # adds, removes and escapes no spaces
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, plain)


class Codec:
    """Encodes texts to ids and decodes ids to bytes with a serialised model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        to_bytes = {ord(c): b for b, c in TO_CHARS.items()}
        names = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size() - 1))
        self.pieces = [name.translate(to_bytes).encode("latin-1") for name in names]
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        parts = self.split(text)
        known = self.known
        new = [p for p in dict.fromkeys(parts) if p not in known]
        if new:
            mapped = [p.encode().decode("latin-1").translate(TO_CHARS) for p in new]
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(dict.fromkeys(parts))
                mapped = [p.encode().decode("latin-1").translate(TO_CHARS) for p in new]
            for part, ids in zip(new, self.processor.encode(mapped, num_threads=1)):
                known[part] = np.array(ids, dtype="<u4").tobytes()
        return b"".join([known[p] for p in parts])

    def decode(self, ids: bytes) -> bytes:
        pieces = self.pieces
        return b"".join([pieces[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])


@lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``ids`` (packed little-endian 32-bit integers) and whether they decode to the text.

    A null text reads as empty.
    """

    @F.pandas_udf("n_tokens long, ids binary, round_trip boolean")
    def encode(texts: pd.Series) -> pd.DataFrame:
        codec, rows = _codec(model), []
        for text in texts:
            ids = codec.encode(text or "")
            rows.append((len(ids) // 4, ids, codec.decode(ids) == (text or "").encode()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids", "round_trip"])

    return docs.select("doc_id", encode("text").alias("of")).select("doc_id", "of.*")


def decoded(tokens: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``encoded``: ``doc_id`` and the ``text`` that the ids stand for. Null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: _codec(model).decode(x or b"").decode("utf-8", "replace"))

    return tokens.select("doc_id", decode("ids").alias("text"))


def digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document, its number of tokens and the SHA-256 of its ids and of the decoded bytes."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def both(texts: pd.Series) -> pd.DataFrame:
        codec, rows = _codec(model), []
        for text in texts:
            ids = codec.encode(text or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", both("text").alias("of")).select("doc_id", "of.*")


def default_vocabulary() -> str:
    """The rank file used if none is given, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return digests(read_table(spark, base_dir, "documents"), model_bytes(read_ranks(default_vocabulary())))
