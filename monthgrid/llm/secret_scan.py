"""Finding secrets, and telling live credentials from examples that everybody copies."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthgrid.llm.corpus import settled, slices, text_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A long run that mixes small letters, capitals and digits, as encoded random bytes do.
MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}")
#: The kinds of findings in the order in which they are listed.  The first three always count.
KINDS = ("assign", "access", "hex", "mixed")
FINDING = "array<struct<start int, kind int, end int, value long>>"
SPANS = "array<struct<start int, kind int, end int, live boolean>>"


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = 2) -> DataFrame:
    """Find the secrets in each document's whole text.

    A value is live if at most ``max_owners`` different owners have it in the
    whole corpus; what more of them have is an example that got copied.
    Assigned values, access keys and long hexadecimal numbers are secrets either
    way; other long mixed strings only when live.

    Returns for each row of ``docs``: ``doc_id``; ``text_key``, a hash of the
    text; ``base`` and ``secrets``, arrays of (start, kind, end, live) sorted by start and
    kind, the first without the mixed strings; ``n_live``; and ``n_repositories``,
    the most that share one of the values.  Offsets are code points, ends
    exclusive.  A null owner or repository counts as one of its own; a null
    text has no secrets.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
        text_of().alias("text"),
    )
    scanned = settled(rows.mapInArrow(_scan, f"row long, doc_id long, text_key long, owner long, repository long, found {FINDING}"), "secrets")
    values = scanned.select("row", "owner", "repository", F.explode("found").alias("f")).select("row", "owner", "repository", "f.*")
    # One row for each value and owner first, so that a value which is everywhere is no burden for one task.
    owners = values.groupBy("value", "owner").agg(F.count_distinct("repository").alias("n"))
    spread = owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    judged = values.join(spread, "value").withColumn("live", F.col("owners") <= max_owners)
    span = F.struct("start", "kind", "end", "live")
    by_row = judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when((F.col("kind") < 3) | F.col("live"), span))).alias("secrets"),
        F.count_if("live").alias("n_live"),
        F.max("repositories").alias("n_repositories"),
    )
    none = F.array().cast(SPANS)
    secrets = F.coalesce("secrets", none)
    return scanned.join(by_row, "row", "left").select(
        "doc_id",
        "text_key",
        F.filter(secrets, lambda s: s["kind"] < 3).alias("base"),
        secrets.alias("secrets"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_repositories", F.lit(0)).alias("n_repositories"),
    )


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", examples: bool = False) -> DataFrame:
    """``docs`` with ``mask`` in place of each live secret that ``find_secrets`` finds in ``text``.

    Values that many owners have copied are no secret and stay, unless ``examples``
    are masked as well.  Null texts stay null; repeated rows are masked alike.
    """
    wanted = F.filter("secrets", lambda s: s["live"] | F.lit(examples)).alias("secrets")
    found = find_secrets(docs).select("doc_id", "text_key", wanted).where(F.size("secrets") > 0).dropDuplicates(["doc_id", "text_key"])
    found = settled(found, "masked").alias("found")
    same = F.col("docs.doc_id").cast("long").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64("docs.text") == F.col("found.text_key"))
    joined = docs.alias("docs").join(found, same, "left")
    hidden = F.pandas_udf(lambda texts, spans: _masked(mask, texts, spans), "string")
    text = F.when(F.col("found.secrets").isNull(), F.col("docs.text")).otherwise(hidden(F.when(F.col("found.secrets").isNotNull(), F.col("docs.text")), F.col("found.secrets")))
    return joined.select([text.alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns])


def _masked(mask: str, texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([masked(text, own, mask) if own is not None else None for text, own in zip(texts, spans, strict=True)], dtype=object)


def masked(text: str, spans: Iterable[Mapping[str, int]], mask: str = "[SECRET]") -> str:
    """``text`` with each span replaced by ``mask``; a span that begins within the one before it joins it."""
    pieces, at = [], 0
    for span in spans:
        if span["start"] >= at:
            pieces += text[at : span["start"]], mask
        at = max(at, span["end"])
    return "".join([*pieces, text[at:]])


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = pa.array(map(_findings, batch.column("text").to_pylist()), pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])))
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], found], [*batch.schema.names[:5], "found"])


def _findings(text: str) -> list[tuple[int, int, int, int]]:
    """Start, kind, end and the value's hash of each match that is long enough."""
    from xxhash import xxh64_intdigest

    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if ":" in text or "=" in text else []
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    base = list(found)
    # Where base findings lie: up to each start, how far they reach.
    base.sort()
    starts, ends = [b[0] for b in base], list(accumulate((b[2] for b in base), max))
    for m in MIXED.finditer(text):
        before = bisect_left(starts, m.end())
        if not before or ends[before - 1] <= m.start():
            found.append((m.start(), 3, m.end(), m[0]))
    return [(a, kind, b, xxh64_intdigest(value.encode()) - (1 << 63)) for a, kind, b, value in found]
