"""Live revenue: arrival order, batches and stops change nothing."""

import datetime as dt
from decimal import Decimal

import pytest

from shopwright.streaming.revenue import LiveRevenue
from tests import rows

#: Made-up files: name, landing hour, rows.
FILES = [
    ("orders_a.csv", 1, [("O1", "C", "P1", "1", "2024-01-01", "5", "shipped"), ("O2", "C", "P1", "2", "2024-01-01", None, "shipped"),
                         ("O3", "C", "P9", "1", "2024-01-01", None, "shipped"), (None, "C", "P1", "1", "2024-01-01", "5", "shipped")]),
    ("orders_b.csv", 2, [("O1", "C", "P1", "1", "01/02/2024", "5", "SHIPPED"), ("O2", "C", "P1", "0", "2024-01-03", "9", "shipped")]),
    ("orders_a.csv", 3, [("O4", "C", "P1", "1", "2024-01-02", "1.005", "pending"), ("O2", "C", "P1", "1", "2024-01-01", "3.0", "lost"),
                         ("O4", "C", "P1", "1", "2024-01-02", "$1.00", "pending")]),
]
WANT = {dt.date(2024, 1, 1): (1, Decimal("3.00"), 0), dt.date(2024, 1, 2): (2, Decimal("6.00"), 1)}


@pytest.mark.parametrize("order,per_batch,stop_at", [([0, 1, 2], None, None), ([2, 1, 0], 1, None), ([1, 0, 2], 1, 1)])
def test_totals_follow_the_newest_rows(spark, scratch, order, per_batch, stop_at):
    prices = spark.createDataFrame([("P1", Decimal("1.5"))], "product_id string, price decimal(18,6)")
    live, stops = LiveRevenue(f"{scratch}/live"), [stop_at]

    def stop(batch_id):
        if batch_id == stops[0]:
            stops[0] = None
            raise RuntimeError("simulated stop")

    for i in order:
        name, hour, lines = FILES[i]
        rows.orders(spark, lines, name, dt.datetime(2024, 1, 5, hour)).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        try:
            live.update(spark, f"{scratch}/landed", prices, per_batch, stop)
        except Exception as error:
            assert "simulated stop" in str(error)
            live.update(spark, f"{scratch}/landed", prices, per_batch)
    assert {r.order_date: tuple(r)[1:] for r in live.read(spark).collect()} == WANT
