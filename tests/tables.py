"""Building small deployment folders for tests, with the real configuration tables."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tests.conftest import data_root

CONFIG = ("aliases", "catalog", "layout_rules", "funnel_stages", "month_marks", "sites")

SCHEMAS = {
    "sheet_rows": pa.schema([("source", pa.string()), ("site_id", pa.int64()), ("row_idx", pa.int32()),
                             ("label", pa.string()), ("cells", pa.list_(pa.string()))]),
    "manifest": pa.schema([("source", pa.string()), ("site_id", pa.int64()), ("year", pa.int32()),
                           ("registered_at", pa.timestamp("us"))]),
    "workbooks": pa.schema([("source", pa.string()), ("site_id", pa.int64()), ("year", pa.int32()),
                            ("landed_at", pa.timestamp("us")), ("content", pa.binary())]),
}


def make_tables(sheet_rows: list[tuple], manifest: list[tuple], workbooks: list[tuple]) -> str:
    """A fresh folder with the given fact rows and the sf0.001 configuration tables."""
    folder = tempfile.mkdtemp(prefix="monthgrid-tables-")
    for name in CONFIG:
        pd.read_parquet(f"{data_root()}/sf0.001/{name}.parquet").to_parquet(os.path.join(folder, f"{name}.parquet"))
    for name, rows in (("sheet_rows", sheet_rows), ("manifest", manifest), ("workbooks", workbooks)):
        schema = SCHEMAS[name]
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
