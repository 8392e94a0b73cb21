"""Quantity changes between a feed's snapshots, worked out by hand."""

from datetime import datetime

from feedcraft.operators.feeds import stock_changes

T1, T2, T3, T4 = (datetime(2024, 1, day) for day in (1, 2, 3, 4))


def test_keys_that_stay_change_go_and_return(spark):
    offers = spark.createDataFrame(
        [("f", "3", 1, T3, "a", 7), ("f", "1", 1, T1, "a", 5), ("f", "2", 1, T2, "a", 5),  # snapshots in any order
         ("f", "1", 2, T1, "b", 0), ("f", "3", 2, T3, "b", 2), ("f", "4", 1, T4, "b", None),
         ("f", "1", 3, T1, "c", 1), ("f", "1", 4, T1, "c", 9), ("f", "1", 4, T1, "c", 9),  # the last line of a snapshot counts
         ("g", "5", 1, T2, "a", 3), ("f", "1", 5, T1, None, 8), ("f", "1", 6, None, "a", 8), (None, "1", 7, T1, "a", 8)],
        "feed string, file string, line_no bigint, snapshot_ts timestamp, key string, quantity bigint")
    rows = [tuple(r) for r in stock_changes(offers).collect()]
    assert sorted(rows, key=lambda r: (r[0], r[1], r[2])) == [
        ("f", "a", T1, 5, None, None, "new"), ("f", "a", T2, 5, 5, 0, "same"), ("f", "a", T3, 7, 5, 2, "changed"), ("f", "a", T4, None, 7, None, "gone"),
        ("f", "b", T1, 0, None, None, "new"), ("f", "b", T2, None, 0, None, "gone"), ("f", "b", T3, 2, None, None, "new"), ("f", "b", T4, None, 2, None, "gone"),
        ("f", "c", T1, 9, None, None, "new"), ("f", "c", T2, None, 9, None, "gone"),
        ("g", "a", T2, 3, None, None, "new")]


def test_no_offers_give_no_changes(spark):
    none = spark.createDataFrame([], "feed string, file string, line_no bigint, snapshot_ts timestamp, key string, quantity bigint")
    assert stock_changes(none).count() == 0
