"""Loading and auditing a folder of workbook files, damaged ones included."""

from __future__ import annotations

import datetime as dt

import pytest

from monthgrid.plans import folders
from monthgrid.sources.folders import list_files
from tests.workbook_files import simple_workbook

FILES = {
    "s1/2024/a b.xlsx": simple_workbook([("RMI - 2024", []), ("Atendimento individual", [4, 5]), ("Atendimento individual", [6])]),
    "s1/2023/relatório.XLSX": simple_workbook([("Atendimento familiar", [7])]),
    "s2/2024/damaged.xlsx": b"PK no workbook",
    "s2/2024/zero.xlsx": b"",
    "s2/2024/unknown.xlsx": simple_workbook([("nota livre", [1])]),
    "s2/2024/unregistered.xlsx": simple_workbook([("Atendimento individual", [9])]),
    "s2/2024/anual.xlsx": simple_workbook([("Atendimento individual", [9])]),
    "notes.txt": b"no workbook",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("workbook folder")
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    (root / "empty" / "deeper").mkdir(parents=True)
    return str(root)


@pytest.fixture(scope="module")
def config(spark, request):
    tables = request.getfixturevalue("sf0001")
    return {name: spark.read.parquet(f"{tables}/{name}.parquet") for name in ("aliases", "catalog", "layout_rules")}


def registrations(spark, names):
    rows = [(source, 2020 + n, 70 + n) for n, source in enumerate(names)]
    return spark.createDataFrame(rows, "source string, year int, site_id long")


def test_every_file_is_listed(spark, folder):
    found = {r.path: r.n_bytes for r in list_files(spark, folder).collect()}
    assert found == {name: len(content) for name, content in FILES.items() if name != "notes.txt"}
    assert list_files(spark, f"file:{folder}/empty").collect() == []


def test_load_registered_files(spark, folder, config):
    names = ["s1/2024/a b.xlsx", "s1/2023/relatório.XLSX", "s2/2024/damaged.xlsx", "s2/2024/zero.xlsx", "s2/2024/unknown.xlsx", "s3/absent.xlsx"]
    for order in (names, names[::-1]):
        load = folders.load_folder(spark, folder, registrations(spark, order), **config)
        year = {name: 2020 + n for n, name in enumerate(order)}
        filled = [(r.source, r.site_id, r.year, r.month, r.indicator, r.value) for r in load.observations.where("value is not null").collect()]
        first, second = names[:2]
        assert sorted(filled) == sorted([
            (first, year[first] - 1950, year[first], 1, "care_individual", 4.0), (first, year[first] - 1950, year[first], 1, "care_individual", 6.0),
            (first, year[first] - 1950, year[first], 2, "care_individual", 5.0), (second, year[second] - 1950, year[second], 1, "care_family", 7.0)])
        assert load.observations.count() == 36
        errors = {r.source: r.status for r in load.errors.collect()}
        assert errors == dict(zip(names[2:], ["unreadable", "unreadable", "empty", "missing"], strict=True))


def test_nothing_registered(spark, folder, config):
    load = folders.load_folder(spark, folder, registrations(spark, []), **config)
    assert load.observations.collect() == [] and load.errors.collect() == []
    assert load.observations.schema["period"].dataType.simpleString() == "date"


def test_names_apart_from_paths(spark, folder, config):
    names = spark.createDataFrame([("s1/2024/a b.xlsx", "s9/sent.xlsx", 9)], "path string, source string, site_id long")
    load = folders.load_folder(spark, folder, registrations(spark, ["s9/sent.xlsx"]), **config, names=names)
    found = load.observations.where("month = 2 and value is not null").collect()
    assert [(r.source, r.site_id, r.period, r.value) for r in found] == [("s9/sent.xlsx", 9, dt.date(2020, 2, 1), 5.0)]


def test_audit_leaves_no_file_out(spark, folder, config):
    found = folders.audit_folder(spark, folder, config["aliases"], config["layout_rules"])
    sizes = {name: len(content) for name, content in FILES.items()}
    assert {r.source.rsplit("/", 1)[1]: tuple(r)[1:] for r in found.collect()} == {
        "a b.xlsx": (sizes["s1/2024/a b.xlsx"], 1, 3, 21, None),
        "relatório.XLSX": (sizes["s1/2023/relatório.XLSX"], 1, 1, 11, None),
        "damaged.xlsx": (14, None, None, None, "unreadable"),
        "zero.xlsx": (0, None, None, None, "unreadable"),
        "unknown.xlsx": (sizes["s2/2024/unknown.xlsx"], 0, 0, 0, "empty"),
        "unregistered.xlsx": (sizes["s2/2024/unregistered.xlsx"], 1, 1, 11, None),
    }
