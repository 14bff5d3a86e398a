import os

import pytest
from pyspark.sql import functions as F


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def write(folder, name, text):
    os.makedirs(local(folder), exist_ok=True)
    with open(os.path.join(local(folder), name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_header_names_are_trimmed(spark):
    from shopwright.sources.feeds import trim_headers
    df = spark.createDataFrame([("O1", "5")], "` order_id` string, `amount ` string")
    assert trim_headers(df).columns == ["order_id", "amount"]


def test_table_reader_binds_by_name(spark, scratch):
    from shopwright.sources.tables import read_table
    df = spark.createDataFrame([("/", "u", 1, 0, 2)],
                               "` page ` string, user_id string, ts_ms bigint, rec_no bigint, extra int")
    df.write.parquet(f"{scratch}/web_event_feed.parquet")
    got = read_table(spark, scratch, "web_event_feed")
    assert [tuple(r) for r in got.select("user_id", "event", "ts_ms", "page", "rec_no").collect()] \
        == [("u", None, 1, "/", 0)]
    df.drop("rec_no").write.parquet(f"{scratch}/other/web_event_feed.parquet")
    with pytest.raises(ValueError, match="rec_no"):
        read_table(spark, f"{scratch}/other", "web_event_feed")


def test_csv_feed_table_refuses_unknown_columns(spark, scratch):
    from shopwright.sources.tables import read_table
    df = spark.createDataFrame([("P1", 2)], "product_id string, line_no bigint")
    df.write.parquet(f"{scratch}/product_feed.parquet")
    assert read_table(spark, scratch, "product_feed").first().asDict() == {
        "product_id": "P1", "product_name": None, "category": None, "price": None, "line_no": 2}
    df.withColumn("coupon", F.lit("X")).write.parquet(f"{scratch}/other/product_feed.parquet")
    with pytest.raises(ValueError, match="coupon"):
        read_table(spark, f"{scratch}/other", "product_feed")


def test_warehouse_table_refuses_missing_columns(spark, scratch):
    from shopwright.sources.tables import read_table
    spark.createDataFrame([("P1",)], "product_id string").write.parquet(f"{scratch}/wh_products.parquet")
    with pytest.raises(ValueError, match="price"):
        read_table(spark, scratch, "wh_products")
