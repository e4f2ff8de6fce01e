"""CSV scans: exact headers, and large files read by many tasks. All files are made up."""

import random

import pytest

from saleslake import schemas
from saleslake.sources import zones

FIELDS = schemas.text_schema(["a", "b", "c"])
VALUES = ["a", '"b ""q"" c"', '"x, y"', '"line\nbreak"', '"two\r\nlines\n\n"', "", '""', " sp ", '5" pipe', '"c\rd"', "é", "\\", '"""start"', '"end"""', '",""\n"', '"\n\n\n\n"']


def write(path, rows, head="a,b,c", end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes((head + end + "".join(",".join(r) + end for r in rows)).encode())


@pytest.fixture
def small_blocks(spark, monkeypatch):
    monkeypatch.setattr(zones, "LARGE_BYTES", 2000)
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("head", ["A,b,c", "a,c,b", "a,b", "a, b,c", "a,b,c,d"])
def test_other_headers_fail(spark, tmp_path, head):
    write(tmp_path / "good.csv", [["1", "2", "3"]])
    write(tmp_path / "other.csv", [["1", "2", "3"]], head=head)
    with pytest.raises(zones.WrongHeader, match="1 file.*other.csv"):
        zones.read_csv(spark, str(tmp_path), FIELDS)


@pytest.mark.parametrize("read,fields", [
    (zones.read_orders_csv, schemas.ORDER_FIELDS), (zones.read_customers_csv, schemas.CUSTOMER_FIELDS), (zones.read_products_csv, schemas.PRODUCT_FIELDS),
])
def test_header_in_capitals_fails_for_every_dataset(spark, tmp_path, read, fields):
    write(tmp_path / "year=2026" / "month=06" / "day=01" / "x.csv", [["1"] * len(fields)], head=",".join(fields).upper())
    with pytest.raises(zones.WrongHeader):
        read(spark, str(tmp_path))
