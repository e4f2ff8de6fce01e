"""Silver and gold tables are replaced whole. All rows are made up."""

import pytest

from saleslake.sources import files, versions


def rows(df):
    return sorted(r[0] for r in df.collect())


def test_reader_keeps_the_version_it_began_with(spark, tmp_path):
    path = str(tmp_path / "t")
    versions.replace(spark.range(3), path)
    begun = versions.read(spark, path)
    versions.replace(spark.range(5, 7), path)
    assert rows(begun) == [0, 1, 2]
    assert rows(versions.read(spark, path)) == [5, 6]
    assert [v != versions.current(path) for v in versions.unused(path)] == [True]


def test_stopped_runs_leave_the_table_as_it_was(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    versions.replace(spark.range(3), path)
    failing = spark.range(4).selectExpr("if(id = 3, raise_error('stopped'), id) id")
    with pytest.raises(Exception, match="stopped"):
        versions.replace(failing, path)
    with monkeypatch.context() as patched:
        patched.setattr(files, "write_json", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            versions.replace(spark.range(9), path)
    assert rows(versions.read(spark, path)) == [0, 1, 2]
    versions.replace(spark.range(2), path)
    assert rows(versions.read(spark, path)) == [0, 1]


def test_table_can_be_made_from_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    versions.replace(spark.range(3), path)
    versions.replace(versions.read(spark, path).selectExpr("id + 10 as id"), path)
    assert rows(versions.read(spark, path)) == [10, 11, 12]


def test_folder_without_a_pointer_is_read_as_it_is(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    assert rows(versions.read(spark, path)) == [0, 1, 2]
    versions.replace(spark.range(1), path)
    assert rows(versions.read(spark, path)) == [0]
