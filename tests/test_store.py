"""Stored tables follow their inputs without jobs over them."""

from __future__ import annotations

import shutil

from monthgrid.sources import store


def test_a_change_of_any_input_is_noticed_without_listing_its_files(spark, tmp_path, monkeypatch):
    rows, folder, single = spark.range(10).coalesce(1), f"{tmp_path}/folder.parquet", f"{tmp_path}/single.parquet"
    rows.write.parquet(folder)
    shutil.copy(next((tmp_path / "folder.parquet").glob("*.parquet")), single)
    with monkeypatch.context() as patched:
        patched.setattr(store, "_files", None)  # listing would fail
        seen = [store.input_digest(spark, [folder, single])]
        assert store.input_digest(spark, [folder, single]) == seen[0]
        rows.write.mode("append").parquet(folder)
        seen.append(store.input_digest(spark, [folder, single]))
        spark.range(500).toPandas().to_parquet(single)
        seen.append(store.input_digest(spark, [folder, single]))
    assert len(set(seen)) == 3


def test_the_files_of_a_folder_that_no_spark_job_wrote_are_listed(spark, tmp_path):
    for name in ("a", "b"):
        folder = tmp_path / "table.parquet" / name
        folder.mkdir(parents=True)
        spark.range(5).toPandas().to_parquet(f"{folder}/1.parquet")
    before = store.input_digest(spark, [str(tmp_path / "table.parquet")])
    assert store.input_digest(spark, [str(tmp_path / "table.parquet")]) == before
    spark.range(6).toPandas().to_parquet(f"{folder}/2.parquet")
    assert store.input_digest(spark, [str(tmp_path / "table.parquet")]) != before


def test_a_stored_table_is_built_again_only_when_its_input_changes(spark, tmp_path):
    path, built = f"{tmp_path}/numbers.parquet", []

    def build():
        built.append(1)
        return spark.read.parquet(path)

    for n in (3, 3, 8):
        if not built or n == 8:
            spark.range(n).write.mode("overwrite").parquet(path)
        assert store.stored_table(spark, "numbers", [path], build).count() == n
    assert len(built) == 2
