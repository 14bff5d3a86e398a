import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopwright import functions as fn


def one_col(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_basic_formats(spark):
    got = one_col(spark, ["2023-06-18", "03/28/2023", "03-May-2023", "not-a-date", "", None],
                  fn.parse_date)
    assert got == [dt.date(2023, 6, 18), dt.date(2023, 3, 28), dt.date(2023, 5, 3),
                   None, None, None]


def test_dates_month_first_then_day_first(spark):
    got = one_col(spark, ["03/04/2024", "28/03/2024", "3-MAY-2024", "02/30/2023",
                          " 2024-1-5\t", "1/2/24", "03-June-2024", "2024/03/05",
                          "2024-01-01 10:00", "2024-003-05", "12024-01-01"], fn.parse_date)
    assert got == [dt.date(2024, 3, 4), dt.date(2024, 3, 28), dt.date(2024, 5, 3), None,
                   dt.date(2024, 1, 5), None, None, None, None, None, None]


def test_date_format_index(spark):
    got = one_col(spark, ["2024-01-31", "01/31/2024", "31-jan-2024", "31/01/2024", "junk", None],
                  fn.date_format_index)
    assert got == [1, 2, 3, 4, None, None]


def test_prices_basic_forms(spark):
    got = one_col(spark, ["30.05", "$98.97", "100", "free", None], fn.parse_price)
    assert got == [Decimal("30.05"), Decimal("98.97"), Decimal("100"), None, None]


def test_prices_edge_cases(spark):
    got = one_col(spark, ["1,000", "0", "$ 12.50", "1.2e+01", "inf", "nan", "-4.00", " 36.45 ",
                          "3.65e+01", ".5", "12,5", "1 2", "", "0.0000005", "0.0000015"],
                  fn.parse_price)
    assert got == [None, Decimal("0"), Decimal("12.5"), Decimal("12"), None, None,
                   Decimal("-4"), Decimal("36.45"), Decimal("36.5"), Decimal("0.5"), None,
                   None, None, Decimal("0"), Decimal("0.000002")]


def test_quantity_and_amount(spark):
    assert one_col(spark, ["2.5", "3.0", "x", " 2 ", "$3", "1O", None], fn.parse_quantity) == \
        [Decimal("2.5"), Decimal("3"), None, Decimal("2"), None, None, None]
    assert one_col(spark, ["$12.345", " $ 7 ", "USD 10", "1,234.50", "-5", "abc"],
                   fn.parse_amount) == \
        [Decimal("12.345"), Decimal("7"), None, None, Decimal("-5"), None]


def test_finalize_truncates_and_rounds_half_even(spark):
    df = spark.createDataFrame([(Decimal("2.7"), Decimal("12.345")),
                                (Decimal("-1.5"), Decimal("12.355"))],
                               "q decimal(18,6), a decimal(18,6)")
    rows = df.select(fn.truncate_units(F.col("q")), fn.round_cents(F.col("a"))).collect()
    assert [tuple(r) for r in rows] == [(2, Decimal("12.34")), (-1, Decimal("12.36"))]


def test_vocabularies(spark):
    assert one_col(spark, ["USA", " u.s.a ", "Ca", "canada", "u s a", "NA", None],
                   fn.normalize_country) == \
        ["United States", "United States", "Canada", "Canada", None, None, None]
    assert one_col(spark, ["ELECTRONICS  ", "Home", "electronic", "home & kitchen"],
                   fn.normalize_category) == ["Electronics", "Home", None, None]
    assert one_col(spark, ["pending", " SHIPPED", "Delivered", "cancelled", "canceled"],
                   fn.normalize_status) == ["Pending", "Shipped", "Delivered", "Cancelled", None]


def test_na_tokens_exact_and_untrimmed(spark):
    got = one_col(spark, ["NA", " NA", "na", "N/A", "", "None", "#N/A", "x"], fn.null_na_tokens)
    assert got == [None, " NA", "na", None, None, None, None, "x"]


def test_trim_unicode_white_space(spark):
    got = one_col(spark, ["  a b\t", "   ", None, "　x\n"], fn.trim_ws)
    assert got == ["a b", "", None, "x"]
    again = one_col(spark, got, fn.trim_ws)
    assert again == got


def test_email_normalisation(spark):
    assert one_col(spark, ["  A.B@Example.COM ", None], fn.normalize_email) == \
        ["a.b@example.com", None]


def test_epoch_to_timestamp_floors_to_seconds(spark):
    got = one_col(spark, [1688400000999, 1688400000, None], fn.epoch_ms_to_ts, "v bigint")
    assert got[0] == dt.datetime(2023, 7, 3, 16, 0, 0)
    assert got[1] == dt.datetime(1970, 1, 20, 13, 0, 0)
    assert got[2] is None


@pytest.mark.parametrize("text,ok", [("a@b.c", True), ("a.b.example", False),
                                     ("a@@b.example", False), ("a b@c.d", False),
                                     ("a@b", False), ("@b.c", False), ("", False)])
def test_email_shape(spark, text, ok):
    from shopwright.plans.entities import EMAIL_SHAPE
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(F.col("v").rlike(EMAIL_SHAPE)).first()[0] is ok


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)],
                               "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(fn.utc_day(F.col("t"))).first()[0] == dt.date(2024, 1, 1)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(fn.utc_day(F.col("t"))).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
