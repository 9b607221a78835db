"""From raw sheet rows to recognised indicator rows and monthly observations.

A sheet is read top to bottom.  Blank rows, titles and section headers are
skipped; a *parent* row (an education level, say) sets the context for the
*child* rows below it ("enrolled", "waiting"), which are renamed
``<parent>_<suffix>``; any other label clears that context.  Labels are then
mapped to indicator codes through the alias table, and every recognised row
expands into twelve monthly observations.

Row order matters only inside one file, so the scan is a window over the file.
A file is cut into blocks of ``block_rows`` rows: the carry-down runs inside
each block in parallel, and a small per-block summary carries the context
across block borders.  A single enormous file therefore never lands in one
task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthgrid.functions import month_name, month_start, parse_cell, strip_unicode

#: Area of indicators the catalog gives no area (stocks and unassigned flows).
FALLBACK_AREA = "Estoque/Educação"
#: Kind of indicators missing from the catalog.
FALLBACK_KIND = "flow"

BLOCK_ROWS = 100_000

OUTCOMES = ("blank", "title", "section", "parent", "orphan_child", "unknown", "recognised")


@dataclass(frozen=True)
class Layout:
    """Sheet layout rules: title prefixes, section headers, parents and children."""

    title_prefixes: tuple[str, ...] = ()
    sections: tuple[str, ...] = ()
    parents: tuple[str, ...] = ()
    children: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_rules(cls, layout_rules: DataFrame) -> "Layout":
        """Build from a ``(rule, text, suffix)`` table; it is configuration, so it is small."""
        rows = layout_rules.select("rule", "text", "suffix").distinct().collect()
        by_rule: dict[str, list] = {}
        for r in rows:
            by_rule.setdefault(r["rule"], []).append(r)
        return cls(
            title_prefixes=tuple(sorted(r["text"] for r in by_rule.get("title_prefix", []))),
            sections=tuple(sorted(r["text"] for r in by_rule.get("section", []))),
            parents=tuple(sorted(r["text"] for r in by_rule.get("parent", []))),
            children={r["text"]: r["suffix"] for r in by_rule.get("child", [])},
        )


def _isin(col: Column, values) -> Column:
    values = list(values)
    return col.isin(values) if values else F.lit(False)


def base_outcome(clean: Column, layout: Layout) -> Column:
    """What a row is before context and aliases are considered."""
    is_title = F.lit(False)
    for prefix in layout.title_prefixes:
        is_title = is_title | clean.startswith(prefix)
    return (
        F.when(clean.isNull() | (clean == "") | (clean == "nan"), "blank")
        .when(is_title, "title")
        .when(_isin(clean, layout.sections), "section")
        .when(_isin(clean, layout.parents), "parent")
        .when(_isin(clean, layout.children), "child")
        .otherwise("other")
    )


def child_suffix(clean: Column, layout: Layout) -> Column:
    if not layout.children:
        return F.lit(None).cast("string")
    pairs = []
    for text, suffix in sorted(layout.children.items()):
        pairs += [F.lit(text), F.lit(suffix)]
    return F.element_at(F.create_map(*pairs), clean)


def classify_rows(
    grid: DataFrame,
    layout: Layout,
    aliases: DataFrame,
    keys: tuple[str, ...] = ("source",),
    keep_skipped: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Classify each distinct sheet row of each file.

    ``grid`` has the file key columns ``keys``, ``row_idx``, ``label`` and any
    other columns to carry (``cells``, ``site_id``).  Exact repeats of a
    ``(keys, row_idx)`` row count once.  Adds ``clean_label``, ``outcome``,
    ``resolved_label`` and ``indicator`` (NULL unless recognised).  With
    ``keep_skipped=False`` blank, title and section rows are dropped before the
    shuffle, which is all consolidation needs.
    """
    keys = list(keys)
    clean = strip_unicode("label")
    rows = grid.withColumn("clean_label", clean).withColumn(
        "_base", base_outcome(F.col("clean_label"), layout)
    )
    if not keep_skipped:
        rows = rows.where(~F.col("_base").isin("blank", "title", "section"))
    # Context marker, as a small code: a parent sets it (its 1-based position
    # in the layout's parent list), any other kept label clears it (0),
    # children and skipped rows leave it unchanged (NULL).
    parents = list(layout.parents)
    radix = len(parents) + 1
    parent_code = F.array_position(F.array(*[F.lit(p) for p in parents]), F.col("clean_label")).cast("long") \
        if parents else F.lit(None).cast("long")
    rows = rows.withColumn("_block", F.floor(F.col("row_idx") / F.lit(block_rows)).cast("long")).withColumn(
        "_marker", F.when(F.col("_base") == "parent", parent_code).when(F.col("_base") == "other", F.lit(0).cast("long"))
    )
    part = [F.col(k) for k in keys] + [F.col("_block")]

    # The last marker of every block is an associative maximum that exact
    # repeats cannot change, so it is aggregated map-side straight from the
    # scan, packed with its row position into one long: only one row per block
    # and task is shuffled.  A small window then carries it into later blocks.
    packed = F.col("row_idx").cast("long") * F.lit(radix) + F.col("_marker")
    blocks = rows.groupBy(*part).agg(F.max(packed).alias("_packed")).select(
        *keys, "_block", (F.col("_packed") % F.lit(radix)).alias("_last")
    )
    before = (
        Window.partitionBy(*[F.col(k) for k in keys]).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.select(*keys, "_block", F.last("_last", ignorenulls=True).over(before).alias("_carry"))

    # One shuffle of the rows by (file, block): dedup and the ordered scan both reuse it.
    rows = rows.repartition(*part).dropDuplicates(keys + ["_block", "row_idx"])
    in_block = (
        Window.partitionBy(*part).orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.withColumn("_local", F.last("_marker", ignorenulls=True).over(in_block))
    rows = rows.join(blocks, keys + ["_block"], "left")

    code = F.coalesce(F.col("_local"), F.col("_carry"))
    has_parent = code.isNotNull() & (code > 0)
    parent = F.element_at(F.array(*[F.lit(p) for p in parents]), code.cast("int")) if parents else F.lit(None)
    is_child = F.col("_base") == "child"
    rows = rows.withColumn(
        "resolved_label",
        F.when(is_child & has_parent, F.concat(parent, F.lit("_"), child_suffix(F.col("clean_label"), layout)))
        .when(F.col("_base").isin("child", "other"), F.col("clean_label")),
    ).withColumn(
        "_lookup", F.when((is_child & has_parent) | (F.col("_base") == "other"), F.col("resolved_label"))
    )

    alias = aliases.select(F.col("label").alias("_lookup"), F.col("indicator"))
    rows = rows.join(alias, "_lookup", "left")
    outcome = (
        F.when(is_child & ~has_parent, "orphan_child")
        .when(F.col("_base").isin("child", "other") & F.col("indicator").isNotNull(), "recognised")
        .when(F.col("_base").isin("child", "other"), "unknown")
        .otherwise(F.col("_base"))
    )
    return rows.withColumn("outcome", outcome).drop("_base", "_block", "_marker", "_local", "_carry", "_lookup")


def recognised_rows(grid: DataFrame, layout: Layout, aliases: DataFrame, keys=("source",)) -> DataFrame:
    """Only the rows that map to an indicator code."""
    return classify_rows(grid, layout, aliases, keys=keys, keep_skipped=False).where(
        F.col("outcome") == "recognised"
    )


def unpivot_months(rows: DataFrame, cells: str = "cells") -> DataFrame:
    """Twelve rows per input row: ``month`` 1-12 and the ``raw`` cell, NULL when absent.

    Cells after December (a yearly total) are ignored; short rows pad with NULL.
    """
    months = F.array(*[F.struct(F.lit(m).alias("month"), F.get(F.col(cells), F.lit(m - 1)).alias("raw")) for m in range(1, 13)])
    others = [c for c in rows.columns if c != cells]
    return rows.select(*others, F.inline(months))


def coerce_values(df: DataFrame, raw: str = "raw", out: str = "value") -> DataFrame:
    """Parse dirty cells into doubles; anything unparseable is NULL."""
    return df.withColumn(out, parse_cell(raw))


def with_period(df: DataFrame) -> DataFrame:
    """Adds ``month_name`` and ``period`` (first day of the month)."""
    return df.withColumn("month_name", month_name(F.col("month"))).withColumn(
        "period", month_start(F.col("year"), F.col("month"))
    )


def attach_catalog(df: DataFrame, catalog: DataFrame, fallback_area: str = FALLBACK_AREA) -> DataFrame:
    """Display name, area and kind of each indicator, with the catalog's fallbacks.

    A code missing from the catalog keeps its code as name, falls in
    ``fallback_area`` and counts as a flow.
    """
    cat = catalog.select(
        F.col("indicator"), F.col("name").alias("_name"), F.col("area").alias("_area"), F.col("kind").alias("_kind")
    )
    return (
        df.join(cat, "indicator", "left")
        .withColumn("name", F.coalesce("_name", "indicator"))
        .withColumn("area", F.coalesce(F.col("_area"), F.lit(fallback_area)))
        .withColumn("kind", F.coalesce(F.col("_kind"), F.lit(FALLBACK_KIND)))
        .drop("_name", "_area", "_kind")
    )


OBS_COLUMNS = [
    "site_id", "source", "year", "month", "month_name", "period", "indicator", "value", "name", "area", "kind",
]


def observations(recognised: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly observations from recognised rows that already carry ``year`` and ``site_id``."""
    obs = unpivot_months(recognised.select("site_id", "source", "year", "indicator", "cells"))
    obs = with_period(coerce_values(obs))
    return attach_catalog(obs, catalog).select(*OBS_COLUMNS)
