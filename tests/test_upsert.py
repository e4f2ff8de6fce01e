"""Stream upserts by key range: replays, stops, splits, and what a batch reads. All rows are made up."""

import glob

import pytest
from pyspark.sql import functions as F

from saleslake.sources import files
from saleslake.streaming.upsert import RangeUpsert, part_column

SCHEMA = "day int, id string, v long"


def partials(batch):
    return batch.groupBy("day", "id").agg(F.sum("v").alias("v"))


def by(key):
    def rebuild(rows):
        return rows.groupBy(*part_column(rows), key).agg(F.count_distinct("day", "id").alias("n"), F.sum("v").alias("v"))

    return rebuild


def table(handler, spark):
    return {row[0]: tuple(row[1:]) for row in handler.read(spark).collect()}


def by_day(root):
    return RangeUpsert(str(root), "day", partials, by("day"), ("v",))


def by_id(root, part_rows=50):
    return RangeUpsert(str(root), "id", partials, by("id"), ("v",), hashed=True, part_rows=part_rows)


def spoil_other_parts(handler, kept):
    """Overwrite the stored partial rows of all parts but ``kept`` with bytes that can't be read."""
    spoilt = 0
    for path in glob.glob(f"{handler.root}/partials/*/*/*.parquet"):
        if f"part={kept}/" not in path:
            with open(path, "wb") as f:
                f.write(b"unreadable")
            spoilt += 1
    return spoilt


def test_replayed_batch_counts_once(spark, tmp_path):
    handler = by_day(tmp_path / "t")
    first = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "a", 5), (None, "c", 7)], SCHEMA)
    second = spark.createDataFrame([(1, "a", 10)], SCHEMA)
    for batch, number in [(first, 0), (second, 1), (second, 1), (first, 0)]:
        handler(batch, number)
    assert table(by_day(tmp_path / "t"), spark) == {1: (2, 13), 2: (1, 5), None: (0, 7)}


def test_batch_reads_only_the_date_it_touches(spark, tmp_path):
    handler = by_day(tmp_path / "t")
    handler(spark.createDataFrame([(d, "a", d) for d in range(1, 6)], SCHEMA), 0)
    assert spoil_other_parts(handler, "3") == 4
    handler(spark.createDataFrame([(3, "b", 1)], SCHEMA), 1)
    assert table(handler, spark) == {1: (1, 1), 2: (1, 2), 3: (2, 4), 4: (1, 4), 5: (1, 5)}


def test_batch_reads_only_the_range_of_its_customer(spark, tmp_path):
    handler = by_id(tmp_path / "t")
    handler(spark.createDataFrame([(d, f"c{k}", 1) for k in range(100) for d in range(10)], SCHEMA), 0)
    before = handler.index()["parts"]
    assert len(before) >= 16
    handler(spark.createDataFrame([(50, "c7", 5)], SCHEMA), 1)
    after = handler.index()["parts"]
    (own,) = {name for name in after if before.get(name) != after[name]}
    assert spoil_other_parts(handler, own) > 0
    handler(spark.createDataFrame([(51, "c7", 5)], SCHEMA), 2)
    assert table(handler, spark) == {f"c{k}": (12, 20) if k == 7 else (10, 10) for k in range(100)}


def test_hot_key_is_not_split_for_ever(spark, tmp_path):
    handler = by_id(tmp_path / "t")
    for number in range(4):
        handler(spark.createDataFrame([(1000 * number + d, "hot", 1) for d in range(400)] + [(number, f"c{k}", 1) for k in range(50)], SCHEMA), number)
    expected = {f"c{k}": (4, 4) for k in range(50)} | {"hot": (1600, 1600)}
    assert table(handler, spark) == expected
    assert max(map(len, handler.index()["parts"])) <= 10


def test_batch_stopped_at_its_last_step_is_done_again(spark, tmp_path, monkeypatch):
    handler = by_day(tmp_path / "t")
    handler(spark.createDataFrame([(1, "a", 1), (2, "a", 1)], SCHEMA), 0)
    late = spark.createDataFrame([(1, "b", 2)], SCHEMA)
    with monkeypatch.context() as patched:
        patched.setattr(files, "write_json", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            handler(late, 1)
    assert table(handler, spark) == {1: (1, 1), 2: (1, 1)}  # readers still see the table as it was
    by_day(tmp_path / "t")(late, 1)
    assert table(handler, spark) == {1: (2, 3), 2: (1, 1)}


def test_replaced_folders_go_after_the_next_batch(spark, tmp_path):
    handler = by_day(tmp_path / "t")
    for number in range(4):
        handler(spark.createDataFrame([(1, f"x{number}", 1)], SCHEMA), number)
    handler(spark.createDataFrame([], SCHEMA), 4)
    assert len(glob.glob(f"{tmp_path}/t/table/*/part=1")) == 1
    assert table(handler, spark) == {1: (4, 4)}
