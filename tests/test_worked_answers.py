"""Operators on a few rows whose answers are worked out by hand, with ties, repeats and infinite values."""

from __future__ import annotations

import datetime as dt

from monthgrid.operators import houses, metrics, models, quality, registrations

INF = float("inf")
T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
OBS = "site_id long, source string, year int, month int, period date, indicator string, value double, kind string"


def _obs(spark, rows):
    """Observations of 2024 from (site_id, source, month, indicator, value)."""
    return spark.createDataFrame([(s, f, 2024, m, dt.date(2024, m, 1), i, v, "stock" if i == "beds" else "flow") for s, f, m, i, v in rows], OBS)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_fullest_version_wins_and_ties_go_to_the_larger_name(spark):
    counts = spark.createDataFrame([("a", 1, 5), ("b", 1, 7), ("c", 1, 7), ("d", 1, 9), ("e", 2, 0)], "source string, site_id long, n_filled long")
    registered = spark.createDataFrame([("a", 2024), ("b", 2024), ("c", 2024), ("e", 2023)], "source string, year int")  # d never was
    assert _rows(quality.select_best_version(counts, registered)) == [(1, 2024, "c", 7, 3), (2, 2023, "e", 0, 1)]


def test_first_and_final_year_of_corrected_files(spark):
    log = [("a", 1, 2023, T1), ("a", 1, 2024, T2), ("a", 1, 2024, T2), ("b", 1, 2024, T1), ("b", 1, 2024, T2), ("c", 2, 2022, T1), ("c", 2, 2021, T1)]
    manifest = spark.createDataFrame(log, "source string, site_id long, year int, registered_at timestamp")
    assert _rows(registrations.registration_corrections(manifest)) == [("a", 1, 2023, 2024, 2), ("c", 2, 2021, 2022, 2)]


def test_files_that_load_nothing(spark):
    registered = spark.createDataFrame([("full", 1, 2024), ("empty", 1, 2024), ("gone", 2, 2023)], "source string, site_id long, year int")
    seen = spark.createDataFrame([("full",), ("full",), ("empty",), ("other",)], "source string")
    found = quality.load_errors(registered, seen, seen.where("source = 'full'"))
    assert _rows(found.drop("message")) == [("empty", 1, 2024, "empty"), ("gone", 2, 2023, "missing")]


def test_region_totals(spark):
    obs = _obs(spark, [(1, "a", 1, "visits", 4.0), (1, "a", 2, "visits", 6.0), (1, "a", 3, "visits", None), (1, "a", 1, "beds", 50.0),
                       (2, "b", 1, "visits", 5.0), (3, "c", 1, "visits", 2.0), (4, "d", 1, "visits", INF)])
    sites = spark.createDataFrame([(1, "Sul"), (2, "Sul"), (3, None), (4, "Norte")], "site_id long, region string")
    assert _rows(metrics.region_rollup(obs, sites)) == sorted([
        ("site", "Sul", 1, 2024, 10.0), ("site", "Sul", 2, 2024, 5.0), ("site", None, 3, 2024, 2.0), ("site", "Norte", 4, 2024, INF),
        ("region", "Sul", None, 2024, 15.0), ("region", None, None, 2024, 2.0), ("region", "Norte", None, 2024, INF),
        ("all", None, None, 2024, INF),
    ], key=str)


def test_keys_reported_more_than_once(spark):
    obs = _obs(spark, [(1, "b", 1, "visits", 1.0), (1, "a", 1, "visits", 2.0), (1, "a", 2, "visits", INF), (1, "a", 2, "visits", INF),
                       (1, "a", 3, "visits", None), (1, "b", 3, "visits", 3.0), (1, "a", 4, "visits", 1.0)])
    assert _rows(quality.duplicate_observation_keys(obs)) == [
        (1, 2024, 1, "visits", 2, 2, ["a", "b"], 2, True),
        (1, 2024, 2, "visits", 2, 1, ["a"], 2, False),
        (1, 2024, 3, "visits", 2, 2, ["a", "b"], 1, False),
    ]


def test_estimate_is_level_times_regional_index(spark):
    """Site 1 has a level of 15; month 3 of its region is at 30 / 20 of the level.  Site 3 has nothing to go by."""
    obs = _obs(spark, [(1, "a", 1, "visits", 10.0), (1, "a", 2, "visits", 20.0), (1, "a", 3, "visits", None), (1, "a", 4, "visits", INF),
                       (2, "b", 1, "visits", 10.0), (2, "b", 2, "visits", 20.0), (2, "b", 3, "visits", 30.0), (3, "c", 1, "visits", None)])
    sites = spark.createDataFrame([(1, "Sul"), (1, "Sul"), (2, "Sul")], "site_id long, region string")
    found = models.impute_months(obs, sites).select("site_id", "month", "estimate", "is_estimate", "filled_value")
    assert _rows(found) == [
        (1, 1, None, False, 10.0), (1, 2, None, False, 20.0), (1, 3, 22.5, True, 22.5), (1, 4, None, False, INF),
        (2, 1, None, False, 10.0), (2, 2, None, False, 20.0), (2, 3, None, False, 30.0), (3, 1, None, False, None),
    ]


def test_names_of_versions(spark):
    stems = ["rmi", "rmi_v2", "rmi v10", "rmi_v20240115123000", "RMI_vers\u00e3o final", "rmi_versa\u0303o_final", "rmi_v" + "9" * 60]
    files = spark.createDataFrame([(f"s1/2024/{stem}.xlsx",) for stem in stems], "source string")
    family, rank = quality.version_family(files.source)
    found = files.select(family, rank.alias("rank")).collect()
    assert {r[0] for r in found} == {"s1/2024/rmi"}
    order = [int(r.rank) for r in found]
    assert order[:5] == sorted(set(order[:5])) and order[4] == order[5] == order[6]


def test_one_version_of_each_document_is_chosen(spark):
    files = [("s1/a_v1.xlsx", 5), ("s1/A v2.xlsx", 9), ("s1/a_versa\u0303o final.xlsx", 9), ("s2/a_v1.xlsx", 0), ("s2/a_vb.xlsx", 3), ("s3/b_v1.xlsx", 1)]
    registered = [("s1/a_v1.xlsx", 2024, T2), ("s1/A v2.xlsx", 2023, T1), ("s2/a_v1.xlsx", 2022, T1), ("s2/a_vb.xlsx", 2021, T1), ("s1/gone_v1.xlsx", 2020, T1)]
    found = quality.choose_versions(
        spark.createDataFrame(files, "source string, n_filled long"), spark.createDataFrame(registered, "source string, year int, registered_at timestamp"))
    assert {r.source: (r.year, r.choice) for r in found.collect()} == {
        "s1/a_v1.xlsx": (2024, "rejected"), "s1/A v2.xlsx": (2024, "rejected"), "s1/a_versa\u0303o final.xlsx": (2024, "chosen"),
        "s2/a_v1.xlsx": (2022, "chosen"), "s2/a_vb.xlsx": (2021, "chosen"), "s3/b_v1.xlsx": (None, "unregistered")}


def test_residents_of_a_house(spark):
    rows = [(1, "a", 1, "res_current", 10.0), (1, "a", 2, "res_current", 12.0), (1, "b", 2, "res_current", 14.0), (1, "a", 2, "house_admissions", 4.0),
            (1, "a", 2, "house_exits", 1.0), (1, "a", 2, "house_runaways", 1.0), (1, "a", 2, "house_exits", INF),
            (1, "a", 4, "res_current", 9.0), (1, "a", 4, "house_admissions", 0.0), (1, "a", 5, "house_exits", 1.0), (2, "c", 1, "care_family", None), (3, "unlisted", 1, "res_current", 5.0)]
    files = spark.createDataFrame([("a", 7), ("b", 7), ("c", 8)], "source string, house_id long")
    names = spark.createDataFrame([(7, 1, "Casa ")], "house_id long, site_id long, house_name string")
    found = houses.resident_balance(_obs(spark, rows), files, names)
    assert sorted((r[0], r[1], r[2], r[3].month, *tuple(r)[4:]) for r in found.collect()) == [
        (7, 1, "Casa ", 1, 10.0, None, None, None, None), (7, 1, "Casa ", 2, 13.0, 4.0, 2.0, 12.0, 1.0),
        (7, 1, "Casa ", 4, 9.0, 0.0, None, None, None), (7, 1, "Casa ", 5, None, None, None, None, None), (8, None, None, 1, None, None, None, None, None)]
    assert [r.source for r in houses.files_without_house(_obs(spark, rows), files).collect()] == ["unlisted"]
