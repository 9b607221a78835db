"""Upload validation and folding uploads into the archive."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from monthgrid.config import work_dir
from monthgrid.plans import archive, uploads
from tests.tables import make_tables
from tests.workbook_files import simple_workbook

T0 = dt.datetime(2024, 1, 10)
MONTHS = [str(m) for m in range(1, 13)]


def _tables():
    sheet_rows = [
        ("s1/2024/a.xlsx", 1, 0, "RMI - 2024", []),
        ("s1/2024/a.xlsx", 1, 1, "Atendimento individual", MONTHS),
        ("s1/2024/d.xlsx", 1, 0, "Atendimento familiar ", ["5"]),
    ]
    manifest = [("s1/2024/a.xlsx", 1, 2024, T0), ("s1/2024/d.xlsx", 1, 2024, T0)]
    a1 = simple_workbook([("Atendimento individual", [100])])
    a2 = simple_workbook([("Atendimento individual", [200, 201])])
    b = simple_workbook([("Atendimento familiar", [7, 8, 9])])
    c = simple_workbook([("Atendimento individual", [1])])
    e = simple_workbook([("nota livre", [1])])
    workbooks = [
        ("s1/2024/a.xlsx", 1, 2024, T0 + dt.timedelta(days=1), a1),
        ("s1/2024/a.xlsx", 1, 2025, T0 + dt.timedelta(days=2), a2),   # later landing wins, with its year
        ("s1/2024/b.xlsx", 1, 2024, T0 + dt.timedelta(days=1), b),    # a new name appends
        ("s1/2024/c.xlsx", 1, 202, T0 + dt.timedelta(days=1), c),     # year typo: rejected
        ("s1/2024/d.xlsx", 1, 2024, T0 + dt.timedelta(days=3), b""),  # accepted but unreadable
        ("s1/2024/e.xlsx", 1, 2024, T0 + dt.timedelta(days=3), e),    # readable, nothing recognised
    ]
    return make_tables(sheet_rows, manifest, workbooks)


def test_upload_status(spark):
    d = _tables()
    got = {(r["source"], r["landed_at"].day): (r["status"], r["accepted"], r["n_rows"])
           for r in uploads.upload_status(spark, d).collect()}
    assert got == {
        ("s1/2024/a.xlsx", 11): ("ok", True, 1),
        ("s1/2024/a.xlsx", 12): ("ok", True, 1),
        ("s1/2024/b.xlsx", 11): ("ok", True, 1),
        ("s1/2024/c.xlsx", 11): ("bad_year", False, 0),
        ("s1/2024/d.xlsx", 13): ("unreadable", True, 0),
        ("s1/2024/e.xlsx", 13): ("empty", True, 0),
    }


def test_upsert_replaces_by_name(spark):
    d = _tables()
    obs = uploads.upsert_uploads(spark, d)
    rows = obs.where(F.col("value").isNotNull()).select("source", "year", "month", "indicator", "value").collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [
        ("s1/2024/a.xlsx", 2025, 1, "care_individual", 200.0),
        ("s1/2024/a.xlsx", 2025, 2, "care_individual", 201.0),
        ("s1/2024/b.xlsx", 2024, 1, "care_family", 7.0),
        ("s1/2024/b.xlsx", 2024, 2, "care_family", 8.0),
        ("s1/2024/b.xlsx", 2024, 3, "care_family", 9.0),
    ]
    assert obs.count() == 24
    assert archive.consolidate_archive(spark, d).select("source").distinct().count() == 2


def test_only_the_fullest_version_of_a_document_is_loaded(spark):
    sheet_rows = [
        ("s1/2024/r_v1.xlsx", 1, 0, "Atendimento individual", ["1", "2"]),
        ("s1/2024/r_v2.xlsx", 1, 0, "Atendimento individual", ["1", "2", "3"]),
        ("s1/2024/r_v2.xlsx", 1, 1, "Atendimento individual ", ["4"]),  # a second row of the indicator stays
        ("s1/2024/r_completo.xlsx", 1, 0, "Atendimento individual", MONTHS),
        ("s1/2024/q_v1.xlsx", 1, 0, "Atendimento individual", ["7"]),
        ("s1/2024/never.xlsx", 1, 0, "Atendimento individual", ["8"]),
    ]
    manifest = [("s1/2024/r_v1.xlsx", 1, 2023, T0), ("s1/2024/q_v1.xlsx", 1, 2022, T0)]
    day = dt.timedelta(days=1)
    workbooks = [
        ("s1/2024/q_v1.xlsx", 1, 2024, T0 + day, b"damaged"),  # stands for the archive file, and yields nothing
        ("s1/2024/q v2.xlsx", 5, 2021, T0 - day, simple_workbook([("Atendimento familiar", [50])])),
        ("s1/2024/r_v3.xlsx", 1, 1999, T0 + day, simple_workbook([("Atendimento familiar", list(range(12)))])),  # rejected
    ]
    folder = make_tables(sheet_rows, manifest, workbooks)
    found = uploads.consolidate_best_versions(spark, folder)
    filled = sorted(tuple(r) for r in found.where("value is not null").select("site_id", "source", "year", "month", "value").collect())
    assert filled == [(1, "s1/2024/r_v2.xlsx", 2023, 1, 1.0), (1, "s1/2024/r_v2.xlsx", 2023, 1, 4.0), (1, "s1/2024/r_v2.xlsx", 2023, 2, 2.0),
                      (1, "s1/2024/r_v2.xlsx", 2023, 3, 3.0), (5, "s1/2024/q v2.xlsx", 2024, 1, 50.0)]
    choices = {r.source: r.choice for r in uploads.version_choices(spark, folder).collect()}
    assert choices == {"s1/2024/r_v1.xlsx": "rejected", "s1/2024/r_v2.xlsx": "chosen", "s1/2024/q_v1.xlsx": "rejected", "s1/2024/q v2.xlsx": "chosen", "s1/2024/never.xlsx": "unregistered"}


def _landings(spark, folder):
    """The landings in each stored part, in order of decoding."""
    parts = uploads.decoded_parts(spark, folder).values()
    return [sorted((r.source[-6:], r.landed_at.day) for r in p.where("record = 'status'").collect()) for p in parts]


def test_only_new_landings_are_decoded(spark):
    folder = _tables()
    path = f"{folder}/workbooks.parquet"
    first = [("a.xlsx", 11), ("a.xlsx", 12), ("b.xlsx", 11), ("c.xlsx", 11), ("d.xlsx", 13), ("e.xlsx", 13)]
    uploads.upload_status(spark, folder)
    landed = pq.read_table(path)
    content = simple_workbook([("Atendimento familiar", [50])])
    new = pa.Table.from_pylist([{"source": "s1/2024/b.xlsx", "site_id": 1, "year": 2024, "landed_at": T0 + dt.timedelta(days=5), "content": content}], landed.schema)
    pq.write_table(pa.concat_tables([landed, new]), path)
    spark.catalog.refreshByPath(path)
    assert _landings(spark, folder) == [first, [("b.xlsx", 15)]]
    values = uploads.upsert_uploads(spark, folder).where("source like '%b.xlsx' and value is not null").collect()
    assert [(r.month, r.value) for r in values] == [(1, 50.0)]

    pq.write_table(landed.slice(1), path)  # a landing is gone: all are decoded again
    spark.catalog.refreshByPath(path)
    assert _landings(spark, folder) == [first[1:]]


def _stored_years(folder):
    """Files of the merged table by year."""
    found = {}
    for path in glob.glob(f"{work_dir(SparkSession.getActiveSession())}/monthgrid/tables/merged_observations/{hashlib.sha1(folder.encode()).hexdigest()}/year=*/*/*.parquet"):
        found.setdefault(path.split("year=")[1][:4], set()).add((path, os.stat(path).st_mtime_ns))
    return found


def test_one_more_upload_reads_only_its_file_and_writes_only_its_years(spark):
    folder = _tables()
    path = f"{folder}/workbooks.parquet"
    landed = pq.read_table(path)
    os.remove(path)  # the test's own file gives way to a folder of files
    os.mkdir(path)
    pq.write_table(landed, f"{path}/part-1.parquet")
    first = sorted(map(tuple, uploads.upsert_uploads(spark, folder).collect()), key=str)
    before = _stored_years(folder)
    assert set(before) == {"2024", "2025"}

    # The first file is damaged on purpose, with size and time as they were: whoever reads it fails.
    size, time = os.path.getsize(f"{path}/part-1.parquet"), os.stat(f"{path}/part-1.parquet").st_mtime_ns
    columns = landed.drop_columns("content").append_column("content", pa.array([None] * len(landed), pa.binary()))
    pq.write_table(columns, f"{path}/part-1.parquet")  # other columns stay readable
    with open(f"{path}/part-1.parquet", "rb") as file:
        short = file.read()
    footer = int.from_bytes(short[-8:-4], "little") + 8
    with open(f"{path}/part-1.parquet", "wb") as file:
        file.write(short[:-footer] + b"\0" * (size - len(short)) + short[-footer:])
    os.utime(f"{path}/part-1.parquet", ns=(time, time))
    new = {"source": "s1/2023/n.xlsx", "site_id": 1, "year": 2023, "landed_at": T0 + dt.timedelta(days=9), "content": simple_workbook([("Atendimento familiar", [3])])}
    pq.write_table(pa.Table.from_pylist([new], landed.schema), f"{path}/part-2.parquet")
    spark.catalog.refreshByPath(path)
    second = sorted(map(tuple, uploads.upsert_uploads(spark, folder).collect()), key=str)
    assert [r for r in second if r[1] != "s1/2023/n.xlsx"] == first and len(second) == len(first) + 12
    after = _stored_years(folder)
    assert set(after) == {"2023", "2024", "2025"} and all(after[year] == before[year] for year in before)


def test_corrected_content_is_decoded_again(spark):
    folder = _tables()
    path = f"{folder}/workbooks.parquet"

    def cells():
        spark.catalog.refreshByPath(path)
        rows = uploads.decode_workbooks(spark, folder).where("source like '%b.xlsx'").collect()
        return sorted([c for c in r.cells if c] for r in rows)

    before = cells()
    landed = pq.read_table(path).to_pylist()
    schema = pq.read_schema(path)
    landed[2] |= {"content": simple_workbook([("Atendimento familiar", [70])])}
    pq.write_table(pa.Table.from_pylist(landed, schema), path)
    corrected = cells()
    assert corrected != before and ["70"] in corrected
    second = landed[2] | {"content": simple_workbook([("Atendimento familiar", [71])])}
    pq.write_table(pa.Table.from_pylist([*landed, second], schema), path)
    assert ["70"] in cells() and ["71"] in cells()


def test_audit_upload_completeness(spark):
    d = _tables()
    got = {r["source"].rsplit("/", 1)[1]: (r["landed_at"].day, r["n_indicators"], r["n_filled"], r["n_missing"], r["error"])
           for r in uploads.audit_upload_completeness(spark, d).collect()}
    assert got == {
        "a.xlsx": (12, 1, 2, 10, None),          # the latest landing counts
        "b.xlsx": (11, 1, 3, 9, None),
        "c.xlsx": (11, 1, 1, 11, None),          # the declared year plays no part
        "d.xlsx": (13, None, None, None, "unreadable"),
        "e.xlsx": (13, 0, 0, 0, "empty"),
    }


def test_volume_revisions_equal_reloads_of_what_was_there(spark, sf0001):
    """For each New Year: load only what had been registered or had landed by then."""
    found = {(r.as_of.year, r.area, r.year): r for r in uploads.volume_revisions(spark, sf0001).collect()}
    read = {name: pd.read_parquet(f"{sf0001}/{name}.parquet") for name in ("sheet_rows", "manifest", "workbooks")}
    expected = {}
    for year in (2022, 2024, 2026):
        known = {name: t[t[time] < pd.Timestamp(year, 1, 1)] for name, t, time in (
            ("manifest", read["manifest"], "registered_at"), ("workbooks", read["workbooks"], "landed_at"))}
        folder = tempfile.mkdtemp(prefix="monthgrid-known-")
        for name in os.listdir(sf0001):
            if name not in ("manifest.parquet", "workbooks.parquet"):
                os.symlink(f"{sf0001}/{name}", f"{folder}/{name}")
        for name, t in known.items():
            schema = pq.read_schema(f"{sf0001}/{name}.parquet").remove_metadata()
            pq.write_table(pa.Table.from_pandas(t, schema=schema, preserve_index=False), f"{folder}/{name}.parquet")
        flow = uploads.upsert_uploads(spark, folder).where("kind = 'flow'").toPandas()
        flow["value"] = flow["value"].where(np.isfinite(flow["value"]))
        for (area, own), rows in flow.groupby(["area", "year"]):
            expected[year, area, own] = (rows["source"].nunique(), rows["value"].sum())
    assert {k: (r.n_sources, pytest.approx(r.volume or 0)) for k, r in found.items() if k[0] in (2022, 2024, 2026)} == expected
    for (as_of, area, year), r in found.items():
        before = found.get((as_of - 1, area, year))
        assert r.change == (None if before is None or None in (r.volume, before.volume) else r.volume - before.volume)
