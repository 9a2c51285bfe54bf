"""Positions and running values over stretches are those of plain windows, hot and null keys included."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatlens.functions import ranking


@pytest.fixture(scope="module", params=["o", "t", "s"])
def skewed(spark, request):
    """One key holds most rows, some have one, a third have none; ordered by a number, a time or a text."""
    start = dt.datetime(2026, 1, 1)
    data = [(None if i % 3 == 0 else 0 if i % 10 else i, 977 * i if i % 50 else None, start + dt.timedelta(minutes=7 * i),
             f"{i:05}", i, i % 7 == 0, i * 3) for i in range(2000)]
    rows = spark.createDataFrame(data, "k long, o long, t timestamp, s string, tie long, flag boolean, v long")
    return rows, request.param


def collected(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


@pytest.mark.parametrize("sign", ["", "-"])
def test_positions(skewed, sign):
    rows, first = skewed
    order = F.col(first).desc() if sign else F.col(first)
    wanted = rows.withColumn("n", F.count("*").over(Window.partitionBy("k"))).withColumn(
        "position", F.row_number().over(Window.partitionBy("k").orderBy(order, "tie")))
    got = ranking.positions_within(rows, ["k"], [sign + first, "tie"], total="n")
    assert collected(got, "tie", "position", "n") == collected(wanted, "tie", "position", "n")


def test_latest_mark_and_running_balance(skewed):
    rows, first = skewed
    if first == "s":
        pytest.skip("running values are ordered by a number or a time")
    so_far = Window.partitionBy("k").orderBy(first, "tie").rowsBetween(Window.unboundedPreceding, 0)
    wanted = rows.withColumn("last_v", F.last(F.when(F.col("flag"), F.col("v")), ignorenulls=True).over(so_far))
    got = ranking.latest_marked_within(rows, ["k"], [first, "tie"], F.col("flag"), ["v"])
    assert collected(got, "tie", "last_v") == collected(wanted, "tie", "last_v")
    wanted = rows.withColumn("balance", F.sum(F.when(F.col("flag"), 1).otherwise(-1)).over(so_far))
    got = ranking.running_balance_within(rows, ["k"], [first, "tie"], F.col("flag"))
    assert collected(got, "tie", "balance") == collected(wanted, "tie", "balance")


def test_keyed_positions_run_no_job_before_the_result(spark):
    rows = spark.range(10).withColumn("k", F.raise_error(F.lit("evaluated")).cast("long"))
    ranking.positions_within(rows, ["k"], ["-id"])


def test_next_value_crosses_stretches(spark):
    rows = [(k % 3, k * 40_000, f"v{k}") for k in range(30)] + [(7, 5, "x"), (7, 6, None), (7, 7, "y"), (7, 1 << 20, None)]
    df = spark.createDataFrame(rows, "key long, at long, value string").repartition(4)
    got = {(r.key, r.at): r.after for r in ranking.next_within(df, ["key"], ["at"], "value", "after").collect()}
    want = {}
    for key in (0, 1, 2, 7):
        line = sorted(r[1:] for r in rows if r[0] == key)
        want |= {(key, at): follower[1] for (at, _), follower in zip(line, [*line[1:], (None, None)])}
    assert got == want
