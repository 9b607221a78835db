"""Byte-level BPE encoding and decoding of whole documents."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthgrid.llm.byte_pairs import SPLIT, BytePairs, Encoder, Memo, segments, vocabulary_path
from monthgrid.llm.corpus import slices, text_of

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def encode_texts(docs: DataFrame, decoded: bool = False, vocabulary: str = VOCABULARY, folder: str | None = None) -> DataFrame:
    """Token ids of each document's whole text, without special tokens.

    Returns ``doc_id`` and ``ids`` for each row of ``docs``, repeated ones too; a
    null text has no ids.  With ``decoded``, also the bytes that the ids decode to,
    made by the same worker.  ``vocabulary`` is a rank file in ``folder``, by default
    the folder that TOKENIZER_DIR names on each machine.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    encode, decode = partial(_encode, vocabulary, folder), partial(_decode, vocabulary, folder)
    if decoded:
        return rows.mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, decoded binary")
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str = VOCABULARY, folder: str | None = None) -> DataFrame:
    """The same rows and ``decoded``, the bytes that ``ids`` stand for (null for null ids)."""
    return encoded.mapInArrow(partial(_decode, vocabulary, folder), "doc_id long, ids array<int>, decoded binary")


@lru_cache(1)
def _pairs(path: str) -> BytePairs:
    return BytePairs.from_ranks(path)


@lru_cache(1)
def _words(path: str) -> Memo:
    """The ids of a word as packed 32-bit numbers."""
    encoder = Encoder(_pairs(path))

    def encode(word: str) -> bytes:
        pieces = SPLIT.findall(word)
        return array("i", encoder.encode(word.encode())).tobytes() if len(pieces) == 1 else b"".join(map(words.__getitem__, pieces))

    words = Memo(encode)
    return words


@lru_cache(1)
def _tokens(path: str) -> list[bytes]:
    return _pairs(path).tokens


def _encode(vocabulary: str, folder: str | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = _words(vocabulary_path(vocabulary, folder))
    for batch in slices(batches):
        found = [b"".join(map(words.__getitem__, segments(text))) for text in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])


def _decode(vocabulary: str, folder: str | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = _tokens(vocabulary_path(vocabulary, folder))
    for batch in slices(batches):
        ids = batch.column("ids")
        decoded = [None if x is None else b"".join(map(tokens.__getitem__, x)) for x in ids.to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])
