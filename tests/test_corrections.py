"""Rows recovered from misspelt labels, against the rules applied row by row."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from monthgrid.functions import parse_cell
from monthgrid.operators import corrections as C
from monthgrid.operators import normalize as N
from monthgrid.plans import archive
from tests.test_sketches import levenshtein


def _form(text: str) -> str:
    return unicodedata.normalize("NFC", text).lower()


def _read_sheet(labels, layout, alias):
    """Outcome and indicator of each label, from top to bottom."""
    found, parent = [], None
    for label in labels:
        clean = label.strip() if label is not None else ""
        if clean in ("", "nan") or clean.startswith(layout.title_prefixes) or clean in layout.sections:
            found.append((clean, "skipped", None))
        elif clean in layout.parents:
            parent = clean
            found.append((clean, "parent", None))
        elif clean in layout.children:
            code = alias.get(f"{parent}_{layout.children[clean]}") if parent else None
            found.append((clean, "child", code))
        else:
            parent = None
            found.append((clean, "recognised" if clean in alias else "unknown", alias.get(clean)))
    return found


def _recovered(labels, layout, alias):
    """Position, corrected label and indicator of each row gained."""
    before = _read_sheet(labels, layout, alias)
    texts = sorted({*alias, *layout.sections, *layout.parents, *layout.children})
    fixed = []
    for clean, outcome, _ in before:
        if outcome == "unknown":
            distance, text = min((levenshtein(_form(clean), _form(text)), text) for text in texts)
            clean = text if distance <= 2 else clean
        fixed.append(clean)
    after = _read_sheet(fixed, layout, alias)
    return [(i, a[0], a[2]) for i, (b, a) in enumerate(zip(before, after)) if a[2] and not b[2]]


@pytest.fixture(scope="module")
def config(spark, sf0001):
    layout = N.Layout.from_rules(spark.read.parquet(f"{sf0001}/layout_rules.parquet"))
    return layout, spark.read.parquet(f"{sf0001}/aliases.parquet")


def test_a_corrected_parent_or_section_counts_for_the_rows_below(spark, config):
    layout, aliases = config
    labels = [
        "Atendimento individual", "Atendimento indivdual", "Ensino fundamentol", "matriculados", "em espera",
        "desligamentos", "nota livre", "matriculados", "Ensino fundamental", "OBSERVAÇÔES", "matriculados", None, "",
        "Ensino fundamental", "matrículados", "em espera", unicodedata.normalize("NFD", "Evasões"),
    ]
    grid = spark.createDataFrame(
        [("f.xlsx", 1, i, label, ["1"]) for i, label in enumerate(labels)] + [("f.xlsx", 1, 1, labels[1], ["1"])],
        "source string, site_id long, row_idx int, label string, cells array<string>",
    )
    got = C.recovered_rows(N.classify_rows(grid, layout, aliases), layout, aliases).orderBy("row_idx").collect()
    assert [(r.row_idx, r.corrected, r.indicator) for r in got] == [
        (1, "Atendimento individual", "care_individual"),
        (3, "matriculados", "edu_primary_enrolled"),
        (4, "em espera", "edu_primary_waiting"),
        (5, "Desligamentos", "house_exits"),
        (10, "matriculados", "edu_primary_enrolled"),
        (14, "matriculados", "edu_primary_enrolled"),
        (15, "em espera", "edu_primary_waiting"),
        (16, "Evasões", "house_runaways"),
    ]
    alias = {r.label: r.indicator for r in aliases.collect()}
    assert [tuple(r)[1::3] for r in got] == [(i, code) for i, _, code in _recovered(labels, layout, alias)]


def test_nearest_text_is_the_smaller_of_equals_and_never_too_far(spark):
    labels = spark.createDataFrame([("abc",), ("abc",), ("ABCD",), ("xyz",), ("",)], "clean_label string")
    got = {r.clean_label: r.corrected for r in C.nearest_texts(labels, ["abd", "Abe", "abcdefg"], 1).collect()}
    assert got == {"abc": "Abe", "ABCD": "abd"}
    assert C.nearest_texts(labels, []).count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "sf001", "odd"])
def test_recovered_rows_match_the_rules_row_by_row(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)

    def read(name):
        return spark.read.parquet(f"{tables_dir}/{name}.parquet")

    layout = N.Layout.from_rules(read("layout_rules"))
    alias = {r.label: r.indicator for r in read("aliases").collect()}
    year = {}
    for r in sorted(read("manifest").collect(), key=lambda r: (r.registered_at, r.year)):
        year[r.source] = r.year
    sheets: dict = {}
    cells = F.transform("cells", parse_cell)
    for r in read("sheet_rows").withColumn("values", cells).collect():
        if r.source in year:
            sheets.setdefault(r.source, {})[r.row_idx] = r
    want = set()
    for source, rows in sheets.items():
        rows = [rows[i] for i in sorted(rows)]
        for i, corrected, code in _recovered([r.label for r in rows], layout, alias):
            r = rows[i]
            values = [*r["values"], *[None] * 12]
            want |= {(r.site_id, source, year[source], r.row_idx, m, r.label, corrected, code, values[m - 1]) for m in range(1, 13)}
    got = [tuple(r) for r in archive.recover_misspelt_rows(spark, tables_dir).collect()]
    assert len(got) == len(want) > 0
    assert set(got) == want
