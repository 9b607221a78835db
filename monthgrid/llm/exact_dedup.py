"""Exact duplicates by sorting contents.

Rows are range-partitioned by sampled splitters and sorted, so that equal texts
lie next to each other; each row is then compared in full with its neighbour.
The document id is part of the sort key: a text with very many copies spreads
over several partitions, and the first row of a run has the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthgrid.llm.corpus import settled, text_of

#: Leading characters in the splitters.  Splitters go through the driver, so
#: they hold this much of a text and its digest, never the text.
LEAD = 16


def mark_copies(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Mark, for each document, the one that stays of those with equal text.

    Texts are equal when they are identical after each run of ASCII white space
    is replaced by one space.  Returns a row for each row of ``docs``:
    ``doc_id``, ``keep_id`` (the smallest id among the equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text; with
    ``whole_rows`` also ``document``, a struct of all input columns, for the rows
    that are kept; for most others it is null.

    A null text equals the empty one.  Null ids count as larger than all
    others.  Where rows repeat with the same id and text, exactly one is kept.
    """
    row = F.struct("*") if whole_rows else F.lit(None).cast("boolean")
    content = F.regexp_replace(text_of(), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), content.alias("content"), row.alias("document")).withColumn("text_sha256", F.sha2("content", 256))
    order = [F.substring("content", 1, LEAD), F.col("text_sha256"), F.col("doc_id").asc_nulls_last()]
    schema = T.StructType(
        [T.StructField("doc_id", T.LongType()), T.StructField("keep_id", T.LongType()), T.StructField("group_size", T.LongType()), T.StructField("kept", T.BooleanType())]
        + [T.StructField("text_sha256", T.StringType()), T.StructField("at_edge", T.BooleanType()), T.StructField("document", rows.schema["document"].dataType)]
    )
    found = settled(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_runs, schema), "copies")

    # Only the first and the last run of a partition can go on in another one:
    # two rows for each partition, which is what bounds this broadcast.
    edges = found.where("at_edge and kept").groupBy("text_sha256").agg(F.min("keep_id").alias("first_id"), F.sum("group_size").alias("size"))
    joined = found.join(F.broadcast(edges.withColumn("at_edge", F.lit(True))), ["text_sha256", "at_edge"], "left")
    keep_id, at_edge = F.when(F.col("at_edge"), F.col("first_id")).otherwise(F.col("keep_id")), F.col("at_edge")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.when(at_edge, F.col("size")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("kept") & F.col("keep_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
        *["document"] * whole_rows,
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the runs of equal texts in a sorted partition.

    ``waiting`` holds the rows of the run that is still open at a batch's end.  Only
    the first row of a run may be kept, so the others leave their documents behind:
    a text with very many copies is held once.
    """
    waiting: list[pa.RecordBatch] = []
    last, edge = None, True
    for batch in batches:
        text = batch.column("content")
        if not len(text):
            continue
        same = np.empty(len(text), bool)
        same[0] = last is not None and text[0].as_py() == last
        same[1:] = pc.equal(text.slice(1), text.slice(0, len(text) - 1)).to_numpy(zero_copy_only=False)
        last = text[len(text) - 1].as_py()
        starts = np.flatnonzero(~same)
        document = batch.column("document").take(pa.array(np.arange(len(same)), mask=same))
        rows = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_sha256"), document], ["doc_id", "text_sha256", "document"])
        if not len(starts):
            waiting.append(rows)
            continue
        if waiting or starts[0]:
            yield from _marked([*waiting, rows.slice(0, starts[0])], edge)
            edge = False
        if len(starts) > 1:
            if edge:
                yield from _marked([rows.slice(starts[0], starts[1] - starts[0])], True)
                edge, starts = False, starts[1:]
            yield from _marked([rows.slice(starts[0], starts[-1] - starts[0])], False, starts - starts[0])
        waiting = [rows.slice(starts[-1])]
    if waiting:
        yield from _marked(waiting, True)


def _marked(parts: list[pa.RecordBatch], edge: bool, starts: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Rows with their run's first id and length: one run in ``parts``, or those between ``starts``."""
    total = sum(p.num_rows for p in parts)
    starts = np.array([0, total]) if starts is None else starts
    sizes = np.diff(starts)
    first = next(p for p in parts if p.num_rows) if total else None
    done = 0
    for part in parts:
        n = part.num_rows
        if not n:
            continue
        if len(parts) == 1:
            keep = part.column("doc_id").take(pa.array(np.repeat(starts[:-1], sizes)))
            size, kept = np.repeat(sizes, sizes), np.zeros(n, bool)
            kept[starts[:-1]] = True
        else:
            keep = first.column("doc_id").take(pa.array(np.zeros(n, np.int64)))
            size, kept = np.full(n, total), np.arange(done, done + n) == 0
        done += n
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), keep, pa.array(size.astype(np.int64)), pa.array(kept), part.column("text_sha256"), pa.array(np.full(n, edge)), part.column("document")],
            ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "at_edge", "document"],
        )
