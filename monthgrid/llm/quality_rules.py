"""Quality rules: repetition, length, and how well a text compresses.

Prose shrinks by a fairly constant share.  A text that shrinks much more repeats
itself, and one that hardly shrinks is random characters.  Short texts shrink less
than long ones, so the limits depend on the length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthgrid.llm.corpus import slices, text_of

#: Compressed share of the bytes that a text of up to so many bytes may have: length, least, most.
BANDS = ((256, 0.45, 1.3), (1024, 0.33, 0.8), (4096, 0.28, 0.75), (65536, 0.22, 0.7), (float("inf"), 0.15, 0.65))
#: Bytes of the pieces that are also compressed by themselves.
CHUNK = 4096
SYMBOLS = b"#*$%&|<>"
#: Words of the windows that are looked for a second time; a power of two.
WINDOW = 8
RESULT = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, n_chunks long, n_odd_chunks long, fits boolean"


def apply_rules(docs: DataFrame, min_words: int = 20, max_repeated: int = 30, odd_chunks: float = 0.25, bands: tuple = BANDS) -> DataFrame:
    """Measure each text and say whether it is kept.

    A text fails when it has fewer than ``min_words`` words or more than
    ``max_repeated`` per cent of them lie in windows of eight words that occur
    twice (``base_failed``).  Others are dropped if their compressed share lies
    outside of the limits for their length in ``bands``, or if more than a share
    ``odd_chunks`` of their pieces of 4096 bytes do.

    Returns for each row of ``docs``, repeated ones too: ``doc_id``, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one, blank ones aside), ``n_repeat_words``, ``ratio``
    (compressed share, null for an empty text), ``n_chunks``, ``n_odd_chunks``,
    ``base_failed`` and ``kept``.  A null text counts as empty, and fails.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    measured = rows.mapInArrow(partial(_measured, odd_chunks, bands), RESULT)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("fits")).drop("fits")


def _measured(odd_chunks: float, bands: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from zstandard import ZstdCompressor

    compressor = ZstdCompressor(level=3)

    def share(text: bytes) -> tuple[float, bool]:
        ratio = len(compressor.compress(text)) / len(text)
        least, most = next((low, high) for length, low, high in bands if len(text) <= length)
        return ratio, least <= ratio <= most

    for batch in slices(batches):
        found = []
        for string in batch.column("text").to_pylist():
            text = string.encode()
            words = text.split()  # of bytes: only ASCII white space
            space = len(text) - sum(map(len, words))
            ratio, fits = share(text) if text else (None, False)
            # A short rest is joined to the piece before it.
            ends = [*range(CHUNK, len(text) - CHUNK // 2, CHUNK), len(text)]
            chunks = [text[a:b] for a, b in zip([0, *ends], ends, strict=False)] if len(ends) > 1 else []
            odd = sum(not share(chunk)[1] for chunk in chunks)
            symbols = len(text) - len(text.translate(None, SYMBOLS))
            found.append((len(words), len(string) - space, symbols, repeated_lines(text), repeated_words(words), ratio, len(chunks), odd, fits and odd <= odd_chunks * len(chunks)))
        types = [*[pa.int64()] * 5, pa.float64(), *[pa.int64()] * 2, pa.bool_()]
        columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], [f.split()[0] for f in RESULT.split(", ")])


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words which occurs twice or more.

    Numbers stand for different words, then for different pairs of words, pairs
    of these, and so on; equal windows so get equal numbers.
    """
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    found = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    width = 1
    while width < window:
        if len(np.unique(found)) == len(found):
            return 0
        pairs = found[:-width] * len(words) + found[width:]
        found = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    again = np.flatnonzero(np.bincount(found)[found] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + window, -1)
    return int(np.count_nonzero(np.cumsum(covered)))
