"""Cases at the edge of file formats, zones and number ranges."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions.text import json_object
from saleslake.operators import events, files, sales
from saleslake.sources.files import arrow_uri
from saleslake.sources.zones import read_orders_csv


def test_csv_fields_keep_quotes_commas_backslashes_and_line_breaks(spark, tmp_path):
    folder = tmp_path / "year=2026" / "month=1" / "day=2"
    folder.mkdir(parents=True)
    odd = ['card "gold" x', "a,b", "ends with \\", "two\nlines"]
    rows = [[value if c == "payment_method" else "1" for c in schemas.ORDER_FIELDS] for value in odd]
    quote = lambda v: '"' + v.replace('"', '""') + '"'
    (folder / "a.csv").write_text("\n".join([",".join(schemas.ORDER_FIELDS), *[",".join(map(quote, r)) for r in rows]]) + "\n")
    read = [r.payment_method for r in read_orders_csv(spark, str(tmp_path), with_source=False).collect()]
    assert sorted(read) == sorted(odd)


def test_only_whole_objects_are_json(spark):
    lines = ['{"a":1}', '{"a":1} rest', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":', "[1]", "1"]
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    good = rows.where(json_object(F.col("line")).isNotNull()).collect()
    assert [r.line for r in good] == ['{"a":1}']


@pytest.mark.parametrize("run_at", [datetime(2026, 7, 1, 3), datetime(2026, 7, 1, 3, tzinfo=timezone.utc)])
def test_run_instant_is_utc(spark, run_at):
    stamped = sales.stamp_processed_at(spark.range(1), run_at)
    assert stamped.select(F.unix_seconds("processed_at")).first()[0] == 1782874800


def test_event_copies_are_counted_by_hash_aggregate(spark):
    columns = ", ".join([f"{c} string" for c in schemas.EVENT_FIELDS] + [f"{c} int" for c in schemas.FOLDER_FIELDS])
    rows = spark.createDataFrame([("e", "2026-01-01T00:00:00Z", *[None] * (len(schemas.EVENT_FIELDS) - 2), 2026, 1, 1)] * 2, columns)
    deduped = events.event_dedup(rows)
    assert [r.copies for r in deduped.collect()] == [2]
    assert "SortAggregate" not in deduped._jdf.queryExecution().toString()


def test_files_that_are_not_text_pass_the_landing_check(spark):
    rows = [("landing/a.csv", bytearray(b"\xff\xfeorder_id\n1\n"), None), ("raw/docs/x.png", bytearray(b"\x89PNG\xff"), None)]
    assert files.landing_file_check(spark.createDataFrame(rows, "path string, content binary, modified_at timestamp")).count() == 2


def test_spark_names_of_object_stores_suit_arrow():
    assert arrow_uri("s3a://bucket/lake") == "s3://bucket/lake"
