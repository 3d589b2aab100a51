"""Snapshot schema checks and CSV fidelity."""

import pytest

from ordermart import schemas
from ordermart.sources.snapshots import SchemaMismatch, Snapshots, read_snapshot, with_arrival_index
from ordermart.sources.textfiles import read_csv, write_csv


def test_snapshot_with_wrong_type_is_rejected(spark, tmp_path):
    path = str(tmp_path / "shop_sellers.parquet")
    spark.createDataFrame([("s1", 1234, "city", "SP")],
                          "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"
                          ).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        Snapshots(spark, str(tmp_path)).sellers()


def test_snapshot_with_renamed_column_is_rejected(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([("c", "n")], "product_category_name string, english string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_snapshot(spark, path, schemas.RAW_CATEGORY_TRANSLATION)


def test_csv_round_trip_keeps_every_character(spark, tmp_path):
    # Made-up review text for the test: quotes, commas, CRLF and LF breaks, emoji,
    # outer spaces, empty text next to NULL.
    rows = [
        ("r1", "o1", " 4", None, 'diz "ótimo", chegou\r\nantes\ndo prazo ', "2017-01-01 00:00:00", ""),
        ("r2", "o2", None, "", "", None, "2017-01-02 10:00:00"),
        ("r3", "o3", "5", "  ", "😀,😀", "n/a", " "),
        ("r3", "o3", "5", "  ", "😀,😀", "n/a", " "),
    ]
    df = spark.createDataFrame(rows, schemas.RAW_REVIEWS)
    path = str(tmp_path / "csv")
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, schemas.RAW_REVIEWS, multiline=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_header_is_checked_against_schema(spark, tmp_path):
    path = str(tmp_path / "csv")
    spark.createDataFrame([("a", "b")], "x string, y string").write.option("header", True).csv(path)
    with pytest.raises(Exception):
        read_csv(spark, path, schemas.RAW_CATEGORY_TRANSLATION).collect()


def test_csv_keeps_zip_text_with_schema_and_infers_without(spark, tmp_path):
    path = str(tmp_path / "csv")
    spark.createDataFrame([("s1", "01234", "c", "SP")], schemas.RAW_SELLERS).write.option("header", True).csv(path)
    assert read_csv(spark, path, schemas.RAW_SELLERS).first().seller_zip_code_prefix == "01234"
    assert read_csv(spark, path).first().seller_zip_code_prefix == 1234


def test_arrival_index_counts_files_in_path_order(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(i,) for i in range(10)], "v int").repartition(1).write.parquet(path + "/a")
    spark.createDataFrame([(i,) for i in range(10, 15)], "v int").repartition(1).write.parquet(path + "/b")
    df = with_arrival_index(spark.read.parquet(path + "/a", path + "/b"))
    assert sorted((r.arrival, r.v) for r in df.collect()) == [(i, i) for i in range(15)]


def test_partitioned_append_doubles_and_overwrite_replaces(spark, tmp_path):
    from ordermart.sources.staging import write_partitioned

    df = spark.createDataFrame([("a", 2017, 1), ("b", 2017, 2)], "id string, order_year int, order_month int")
    path = str(tmp_path / "t")
    write_partitioned(df, path, "append")
    write_partitioned(df, path, "append")
    assert spark.read.parquet(path).count() == 4
    write_partitioned(df, path, "overwrite")
    assert spark.read.parquet(path).count() == 2
