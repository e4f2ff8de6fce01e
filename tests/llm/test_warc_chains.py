"""Records are found from their chain, in chunks of any size. Pages and archives are made up."""

import random

import pytest

from saleslake.llm import warc

RECORD = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\n"


def write_archive(folder, seed):
    """An archive whose payloads hold record text, also some that leads on to true records; its record places."""
    pick, data, places = random.Random(seed), b"", []
    for _ in range(60):
        fakes = [RECORD.format(pick.choice([0, 3, 60, 10_000])) + "x" * pick.randint(0, 5) for _ in range(pick.randint(0, 4))]
        body = "".join(fakes)
        if fakes and pick.random() < 0.5:
            body += RECORD.format(0)  # its successor begins where the next record does
        places.append(len(data))
        data += (RECORD.format(len(body)) + body + "\r\n\r\n").encode()
    (folder / f"{seed}.warc").write_bytes(data)
    return places


@pytest.mark.parametrize("chunk", [50, 700, 1 << 20])
def test_only_records_of_the_chain_are_found(spark, tmp_path, chunk):
    expected = {(f"{seed}.warc", at) for seed in range(3) for at in write_archive(tmp_path, seed)}
    found = warc.reachable(warc.candidates(spark, str(tmp_path), chunk)).select("path", "at").collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.at) for r in found) == sorted(expected)


def test_damaged_archive_is_an_error(spark, tmp_path):
    write_archive(tmp_path, 1)
    with open(tmp_path / "1.warc", "ab") as f:
        f.write(b"cut off")
    with pytest.raises(ValueError, match="1.warc"):
        warc.reachable(warc.candidates(spark, str(tmp_path), 700))


def test_header_of_several_megabytes(spark):
    pages = spark.createDataFrame([(1, "http://a.org/" + "x" * (3 << 20), "text"), (2, "http://a.org/", "text"), (3, None, None)], "page_id long, url string, html string")
    got = {tuple(r)[0:1] + (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(pages).collect()}
    assert got == {(1, 4, "response", None), (2, 4, "revisit", 1), (3, 0, "response", None)}
