"""Near duplicates by SimHash fingerprints that differ in a few bits.

Fingerprints are embedded as the numbers of set bits in each pair of bits.  The
Manhattan distance of two such vectors is never above the number of differing
bits.  So in one half of the vector, fingerprints that differ in up to five bits
are at most two apart, and there is a point of the grid within one step of both:
they meet in a cell there and are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthgrid.llm.components import components
from monthgrid.llm.corpus import settled, slices, text_of

#: The seed of the shingle hashes.
SEED = 42
#: Fingerprints of a cell that are compared in one piece.
CROWDED = 4096


def mark_near_copies(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint each document and find the group that it is linked to.

    ``distance`` is the largest number of differing bits of a link, 5 at most.
    Returns for each row of ``docs``: ``doc_id``; ``text_key``, a hash of the text
    that tells apart rows with the same id; ``fingerprint`` (long);
    ``component_id``, the smallest id reachable through links; and ``kept``, true
    for one document of each group.  Rows that repeat both id and text count as
    one document.  A null id is never a ``component_id`` unless all ids of the group
    are null.  Texts without words, null ones too, have fingerprint 0.
    """
    if not 0 <= distance <= 5:
        raise ValueError("distance must be between 0 and 5")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), text_of().alias("text"))
    prints = settled(rows.mapInArrow(partial(_fingerprints, words), "doc_id long, text_key long, fingerprint long"), "fingerprints")

    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = prints.groupBy("fingerprint").agg(F.min(own).alias("first"))
    cells = first.select("fingerprint").mapInArrow(_cells, "cell long, fingerprint long")
    roots = components(near_pairs(cells, distance)).withColumnRenamed("node", "fingerprint")

    rooted = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("keep"))
    kept = rooted.select("fingerprint", "root").join(groups, "root").select("fingerprint", "keep")
    return prints.join(kept, "fingerprint", "left").select("doc_id", "text_key", "fingerprint", F.col("keep.doc_id").alias("component_id"), own.eqNullSafe(F.col("keep")).alias("kept"))


def near_pairs(cells: DataFrame, distance: int, limit: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``distance`` that share a ``cell``.

    Cells of more than ``limit`` fingerprints are split first.  A cell says something
    about one half of the bits.  The other half is cut into more pieces than bits
    may differ, so two near fingerprints agree in one of them at least, and meet
    in the part of the cell for that piece.
    """

    def compared(rows: DataFrame, limit: int | None) -> DataFrame:
        return rows.repartition("cell").sortWithinPartitions("cell", "fingerprint").mapInArrow(partial(_links, distance, limit), "a long, b long, cell long")

    found = settled(compared(cells, limit), "links")
    crowded = found.where("b is null").select("cell", F.col("a").alias("fingerprint"))
    upper_half = F.shiftright("cell", 32).bitwiseAND(1) == 1
    other = F.when(upper_half, F.col("fingerprint")).otherwise(F.shiftrightunsigned("fingerprint", 32)).bitwiseAND(0xFFFFFFFF)
    pieces = max(distance + 1, 3)
    width = -(-32 // pieces)
    # The cell takes 33 bits, the number of the piece three more.
    parts = [F.shiftright(other, n * width).bitwiseAND((1 << width) - 1) * F.lit(1 << 36) + F.lit((n + 1) << 33) + F.col("cell") for n in range(pieces)]
    split = crowded.select(F.explode(F.array(*parts)).alias("cell"), "fingerprint")
    return found.where("b is not null").unionByName(compared(split, None)).select("a", "b")


def drop_near_copies(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group that ``mark_near_copies`` finds."""
    marks = mark_near_copies(docs, words, distance)
    dropped = settled(marks.where("not kept").select("doc_id", "text_key").distinct(), "dropped").alias("dropped")
    same = F.col("docs.doc_id").cast("long").eqNullSafe(F.col("dropped.doc_id")) & (F.xxhash64("docs.text") == F.col("dropped.text_key"))
    return docs.alias("docs").join(dropped, same, "left_anti")


def _fingerprints(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = np.array([_fingerprint(text.encode(), words) for text in batch.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))], ["doc_id", "text_key", "fingerprint"])


def _fingerprint(text: bytes, size: int) -> int:
    """The bits set in more than half of the shingles' hashes."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: only ASCII letters and white space
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
    if len(words) <= size:
        hashes = [xxh64_intdigest(joined, SEED)]
    else:
        hashes = [xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[size:], strict=False)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = np.add.reduce(bits, axis=0, dtype=np.uint32) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The grid points within one step of each fingerprint's vector, in either half.

    A count of 0 to 2 set bits takes two bits, so half a vector takes 32.
    """
    pairs = np.uint64(0x5555555555555555)
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        bits = prints.view(np.uint64)
        counts = (bits & pairs) + (bits >> np.uint64(1) & pairs)
        cells, members = [], []
        for half in (0, 1):
            point = (counts >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
            cells.append(point | half << 32)
            members.append(prints)
            for at in range(0, 32, 2):
                count = point >> at & 3
                for step, can in ((1, count < 2), (-1, count > 0)):
                    cells.append(point[can] + (step << at) | half << 32)
                    members.append(prints[can])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells)), pa.array(np.concatenate(members))], ["cell", "fingerprint"])


def _links(distance: int, limit: int | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each cell; rows come sorted by cell.

    The last cell of a batch may go on in the next one and waits for it.  Cells with
    more than ``limit`` rows aren't compared: their rows come back, without ``b``.
    """
    cells, prints = np.empty(0, np.int64), np.empty(0, np.int64)
    crowded = None  # the cell whose rows come back as they arrive
    for batch in batches:
        cells = np.concatenate([cells, batch.column("cell").to_numpy()])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
        if not len(cells):
            continue
        cut = int(np.searchsorted(cells, cells[-1]))
        yield from _compared(distance, limit, cells[:cut], prints[:cut], crowded)
        cells, prints = cells[cut:], prints[cut:]
        if cells[0] == crowded or limit and len(cells) > limit:
            crowded = cells[0]
            yield from _compared(distance, limit, cells, prints, crowded)
            cells, prints = cells[:0], prints[:0]
    yield from _compared(distance, limit, cells, prints, crowded)


def _compared(distance: int, limit: int | None, cells: np.ndarray, prints: np.ndarray, crowded: int | None) -> Iterator[pa.RecordBatch]:
    """The links of whole cells, and the rows of crowded ones."""
    if not len(cells):
        return
    _, at, size = np.unique(cells, return_inverse=True, return_counts=True)
    many = (size[at] > limit) | (cells == crowded) if limit else np.zeros(len(cells), bool)
    a, b = _linked(distance, cells[~many], prints[~many])
    nothing = pa.nulls(int(many.sum()), pa.int64())
    columns = [pa.array(np.concatenate([a, prints[many]])), pa.concat_arrays([pa.array(b), nothing]), pa.concat_arrays([pa.nulls(len(b), pa.int64()), pa.array(cells[many])])]
    yield pa.RecordBatch.from_arrays(columns, ["a", "b", "cell"])


def _linked(distance: int, cell: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a cell that are within ``distance``, as few as possible.

    Compares each row with the next one of its cell, with the one after that,
    and so on; a pair that is connected already needs no link.
    """
    parent = np.arange(len(cell))
    found: list[tuple[int, int]] = []
    at, shift = np.arange(len(cell)), 1
    while True:
        at = at[: np.searchsorted(at, len(cell) - shift)]
        at = at[cell[at] == cell[at + shift]]
        if not len(at):
            break
        near = at[np.bitwise_count((prints[at] ^ prints[at + shift]).view(np.uint64)) <= distance]
        a, b = _roots(parent, near), _roots(parent, near + shift)
        for i in near[a != b].tolist():
            a, b = _root(parent, i), _root(parent, i + shift)
            if a != b:
                parent[b] = a
                found.append((i, i + shift))
        shift += 1
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[at], at):
        at = up
    return at


def _root(parent: np.ndarray, at: int) -> int:
    while parent[at] != at:
        parent[at] = at = parent[parent[at]]
    return int(at)
