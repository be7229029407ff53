"""The curated table: redelivered, split, late and replayed deliveries."""

import datetime as dt
import os
import random

from centroidal.schema import LINE_SCHEMA
from centroidal.sources import curated

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def delivery(path, day, values):
    """A made-up delivery: one number stands for all ten fields, text for a bad line."""
    return [(path, i, "site_0001", DAY + dt.timedelta(days=day), "\t".join([str(v)] * 10))
            for i, v in enumerate(values, 1) if v is not None]


def current(deliveries):
    """File, line and number of the valid lines of each file's latest delivery."""
    latest = {}
    for rows in deliveries:
        for path, line, _, at, value in rows:
            if path not in latest or at > latest[path][0]:
                latest[path] = (at, set())
            if at == latest[path][0]:
                latest[path][1].add((path, line, value.split("\t")[0]))
    return sorted((p, i, float(v)) for _, rows in latest.values() for p, i, v in rows if v != "bad")


def stored(spark, path):
    return sorted((r.file_path, r.line_no, r.Y2) for r in curated.read_curated(spark, path).collect())


def merge(spark, rows, path):
    curated.merge_lines(spark.createDataFrame(rows, LINE_SCHEMA), path)


def test_deliveries_replace_whole_files(spark, tmp_out):
    path = os.path.join(tmp_out, "table")
    first = delivery("a", 1, [1, 2, 3]) + delivery("b", 1, [4, "bad"])
    merge(spark, first + first[:2], path)
    assert stored(spark, path) == [("a", 1, 1.0), ("a", 2, 2.0), ("a", 3, 3.0), ("b", 1, 4.0)]
    again = delivery("a", 2, [7, None, "bad"])  # line 2 is gone and line 3 is bad now
    merge(spark, again, path)
    assert stored(spark, path) == [("a", 1, 7.0), ("b", 1, 4.0)]
    merge(spark, first, path)  # an old delivery comes once more
    merge(spark, again, path)  # a replayed batch
    assert stored(spark, path) == [("a", 1, 7.0), ("b", 1, 4.0)]
    assert sorted((r.file_path, r.line_no, r.reason) for r in curated.read_quarantine(spark, path).collect()) == [
        ("a", 3, "bad_number"), ("b", 2, "bad_number")]


def test_a_batch_writes_only_its_files(spark, tmp_out):
    path = os.path.join(tmp_out, "table")
    merge(spark, delivery("a", 1, range(50)) + delivery("b", 1, [1]), path)
    merge(spark, delivery("b", 2, [2]), path)
    part = [p for p in os.listdir(f"{path}/lines") if p.startswith("merge-2-")]
    assert spark.read.parquet(f"{path}/lines/{part[0]}").count() == 1


def test_a_stopped_batch_leaves_nothing(spark, tmp_out, monkeypatch):
    path = os.path.join(tmp_out, "table")
    rows = delivery("a", 1, [1, 2])
    merge(spark, rows[:1], path)
    spark.createDataFrame([("a", 2, "x", DAY, *[5.0] * 10)], curated.DESIGNS).write.parquet(f"{path}/lines/merge-2-ab")
    assert stored(spark, path) == [("a", 1, 1.0)]
    merge(spark, rows[1:], path)
    assert stored(spark, path) == [("a", 1, 1.0), ("a", 2, 2.0)]


def test_any_batching_gives_the_same_table(spark, tmp_out):
    rng = random.Random(5)
    deliveries = [delivery(rng.choice("abc"), day, [rng.choice([None, "bad", 1, 2, 3]) for _ in range(4)]) for day in range(8)]
    rows = [r for d in deliveries for r in d]
    for n, order in enumerate((rows, rng.sample(rows, len(rows)))):
        path = os.path.join(tmp_out, f"table{n}")
        for batch in range(4):
            merge(spark, order[batch::4] if n else order[batch * len(rows) // 4:(batch + 1) * len(rows) // 4], path)
        assert stored(spark, path) == current([rows])
