"""File zones: listing, byte-exact copies, CSV scans, JSON export, batch landing and full runs."""

import hashlib
import os
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

JOB_FAILED = (PySparkException, Py4JJavaError)

from saleslake import schemas
from saleslake.plans import ingest
from saleslake.sources import files, zones

HEADER = ",".join(schemas.ORDER_FIELDS)


def write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


@pytest.fixture()
def tree(tmp_path):
    root = str(tmp_path / "lake")
    write(root, "raw/orders/year=2026/month=06/day=01/Bestellungen Ü 1.csv",
          ("﻿" + HEADER + "\r\nO1,2026-06-01T10:00:00Z,C1,P1,2,10.00,AUD,card,web\r\n\r\n").encode())
    write(root, "raw/orders/year=2026/month=06/day=01/empty.csv", b"")
    write(root, "raw/orders/year=2026/month=06/day=02/_SUCCESS", b"")
    write(root, "raw/orders/year=2026/month=06/day=02/.hidden.csv.crc", b"\x00\x01junk")
    write(root, "raw/orders/year=2026/month=06/day=02/b.csv", (HEADER + "\nO2,2026-06-02T01:00:00Z,C1,P2,1,5.5,AUD,card,web\n").encode())
    write(root, "raw/customers/customers.csv", (",".join(schemas.CUSTOMER_FIELDS) + "\nC1,A,B,a@x,AU,NSW,2024-01-01T00:00:00Z,gold\n").encode())
    write(root, "raw/products/products.csv", (",".join(schemas.PRODUCT_FIELDS) + "\nP1,S1,N1,Home,10.00,AUD,true\nP2,S2,N2,Toys,5.50,AUD,False\n").encode())
    write(root, "landing/p/x.csv", b"customer_id,order_id\n")
    return root


def test_listing_sees_hidden_empty_and_unicode_files(spark, tree):
    got = {r["path"]: r for r in files.list_files(spark, tree).collect()}
    assert "raw/orders/year=2026/month=06/day=02/_SUCCESS" in got
    assert got["raw/orders/year=2026/month=06/day=02/.hidden.csv.crc"]["bytes"] == 6
    name = "raw/orders/year=2026/month=06/day=01/Bestellungen Ü 1.csv"
    assert got[name]["directory"] == "raw/orders/year=2026/month=06/day=01" and got[name]["name"] == "Bestellungen Ü 1.csv"
    assert len(got) == 8


def test_copy_failure_fails_the_job(spark, tmp_path):
    pairs = spark.createDataFrame([("raw/missing.csv", "bronze/missing.csv")], "source_path string, target_path string")
    with pytest.raises(files.CopyFailed):
        files.copy_files(spark, pairs, str(tmp_path), str(tmp_path), str(tmp_path / "manifest"))


def test_landing_a_batch_twice_leaves_one_file(spark, sf0001, tmp_path):
    root = str(tmp_path / "orders")
    write(root, "year=2026/month=07/day=01/other.csv", (HEADER + "\n").encode())
    at = datetime(2026, 7, 1, 3, 4, 5)
    first = ingest.ingest_fake_orders(spark, sf0001, root, n=5, seed=7, run_at=at).collect()
    second = ingest.ingest_fake_orders(spark, sf0001, root, n=5, seed=7, run_at=at).collect()
    folder = os.path.join(root, "year=2026/month=07/day=01")
    assert sorted(os.listdir(folder)) == ["orders_extra_20260701030405.csv", "other.csv"]
    assert sorted(map(tuple, first)) == sorted(map(tuple, second)) and len(first) == 5
    text = open(os.path.join(folder, "orders_extra_20260701030405.csv"), "rb").read()
    assert text.startswith(HEADER.encode() + b"\n") and b"\r" not in text
    assert first[0]["order_id"].startswith("ORD-20260701030405-000")


def test_landing_file_check_classifies_files(spark):
    from saleslake.operators.files import landing_file_check

    # Made-up file contents for the test.
    rows = [
        ("raw/orders/year=2026/month=06/day=01/a.CSV", ("﻿" + HEADER + "\r\nO1,x\r\n\r\n  \nO2,y\n").encode()),
        ("landing/p/b.csv", b"customer_id,order_id\nC,O\n"),
        ("raw/orders/year=2026/month=06/day=01/_SUCCESS", b""),
        ("raw/orders/year=2026/month=06/day=01/.a.csv.crc", b"\x00\x01"),
        ("raw/orders/year=2026/month=06/day=02/empty.csv", b""),
        ("raw/web_events/year=2026/month=06/day=01/e.jsonl", b"{}\n"),
        ("raw/docs/readme.txt", b"note"),
        ("raw/customers/customers.csv", b"customer_id\n"),
    ]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = {r["path"]: r for r in landing_file_check(df).collect()}
    a = got["raw/orders/year=2026/month=06/day=01/a.CSV"]
    assert (a["kind"], a["header"], a["header_ok"], a["data_lines"]) == ("orders_csv", HEADER, True, 2)
    b = got["landing/p/b.csv"]
    assert (b["kind"], b["header_ok"], b["data_lines"]) == ("orders_csv", False, 1)
    kinds = {p: r["kind"] for p, r in got.items()}
    assert kinds["raw/orders/year=2026/month=06/day=01/_SUCCESS"] == "hidden"
    assert kinds["raw/orders/year=2026/month=06/day=01/.a.csv.crc"] == "hidden"
    assert kinds["raw/orders/year=2026/month=06/day=02/empty.csv"] == "empty"
    assert kinds["raw/web_events/year=2026/month=06/day=01/e.jsonl"] == "events_jsonl"
    assert kinds["raw/docs/readme.txt"] == "other" and kinds["raw/customers/customers.csv"] == "other"
    assert got["raw/docs/readme.txt"]["header"] is None
