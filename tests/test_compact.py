"""Merging small order files: same rows afterwards, also when a run is stopped. All files are made up."""

import glob
import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.plans import compact, ingest
from saleslake.sources import files, zones

HEAD = ",".join(schemas.ORDER_FIELDS)
DAY = "year=2026/month=06"


def line(order, product="P1", channel="web"):
    return f"{order},2026-06-01T00:00:00Z,C1,{product},1,2.50,AUD,card,{channel}"


FILES = {
    f"{DAY}/day=01/orders.csv": f"{HEAD}\n{line('O1')}\n{line('O1')}\n",
    f"{DAY}/day=01/orders extra+1.csv": f"﻿{HEAD}\r\n{line('O2')}\r\n\r\n",
    f"{DAY}/day=01/odd.csv": HEAD + '\n"O ""3""\nnext, line", 2026 ,,"","  ",é,"a,b",\\,"c\rd"\n,,,,,,,,x\n',
    f"{DAY}/day=01/empty.csv": "",
    f"{DAY}/day=01/_SUCCESS": "",
    f"{DAY}/day=01/.hidden.csv": "no orders",
    f"{DAY}/day=02/one.csv": f"{HEAD}\n{line('O4')}\n",
    f"{DAY}/day=03/header.csv": f"{HEAD}\n",
    f"{DAY}/day=04/a.csv": HEAD + "".join(f"\n{line(f'A{k}')}" for k in range(40)),
    f"{DAY}/day=04/b.csv": HEAD + "".join(f"\n{line(f'B{k}')}" for k in range(40)),
    f"{DAY}/day=04/c.csv": HEAD + "".join(f"\n{line(f'C{k}')}" for k in range(4)),
}
REPORT = {(1, 4, 1, 5), (2, 1, 1, 1), (3, 1, 0, 0), (4, 3, 2, 84)}


@pytest.fixture
def root(tmp_path):
    for path, text in FILES.items():
        target = tmp_path / "orders" / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode())
    return str(tmp_path / "orders")


def scan(spark, root):
    return Counter(tuple(r) for r in zones.read_orders_csv(spark, root, with_source=False).collect())


def merge(spark, root):
    return {tuple(r)[2:] for r in compact.compact_order_files(spark, root, target_bytes=4000).collect()}


def order_paths(root):
    return {p[len(root) + 1 :] for p in glob.glob(f"{root}/year=*/**/[!_.]*.csv", recursive=True)}


def test_rows_stay_and_files_become_few(spark, root):
    before = scan(spark, root)
    assert merge(spark, root) == REPORT
    assert scan(spark, root) == before
    left = order_paths(root)
    assert len(left) == 4 and f"{DAY}/day=02/one.csv" in left
    for hidden in ("_SUCCESS", ".hidden.csv"):
        with open(f"{root}/{DAY}/day=01/{hidden}") as f:
            assert f.read() == FILES[f"{DAY}/day=01/{hidden}"]
    again = merge(spark, root)
    assert order_paths(root) == left
    assert again == {(1, 1, 1, 5), (2, 1, 1, 1), (4, 2, 2, 84)}


def test_stopped_before_the_note_changes_nothing(spark, root, monkeypatch):
    before, paths = scan(spark, root), order_paths(root)
    with monkeypatch.context() as patched:
        patched.setattr(files, "write_json", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            merge(spark, root)
    assert order_paths(root) == paths
    assert merge(spark, root) == REPORT
    assert scan(spark, root) == before


@pytest.mark.parametrize("moved", [0, 1, 5, 9, 11])
def test_stopped_between_moves_is_finished_by_the_next_run(spark, root, monkeypatch, moved):
    before = scan(spark, root)

    def some_moves(spark, orders_root, run):
        moves = spark.read.parquet(f"{orders_root}/{run}/moves").orderBy("step", "source").collect()
        assert len(moves) == 11
        for move in moves[:moved]:
            target = f"{orders_root}/{move.target}"
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.rename(f"{orders_root}/{move.source}", target)
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(compact, "carry_out", some_moves)
        with pytest.raises(OSError, match="stopped"):
            merge(spark, root)
    assert merge(spark, root) == REPORT
    assert scan(spark, root) == before


def test_batch_landed_again_after_merging_is_not_doubled(spark, root):
    at = datetime(2026, 6, 1, 3)
    batch = spark.createDataFrame([tuple(line("N1").split(",")), tuple(line("N2").split(","))], schemas.ORDER_FIELDS)
    for _ in range(2):
        ingest.land_order_batch(spark, batch, root, at)
    landed = scan(spark, root)
    assert sum(n for row, n in landed.items() if row[0] in ("N1", "N2")) == 2
    merge(spark, root)
    kept = ingest.land_order_batch(spark, batch, root, at)
    assert scan(spark, root) == landed
    assert spark.read.csv(kept, header=True).count() == 2
    with pytest.raises(ValueError, match="can't be replaced"):
        ingest.land_order_batch(spark, batch.withColumn("quantity", F.lit("9")), root, at)
    assert scan(spark, root) == landed
