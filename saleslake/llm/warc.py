"""Write pages as WARC archives and read archives in parallel, also when payloads hold WARC text.

Writing is one Spark text sink whose line separator is the end mark of a record. Repeated
payloads become revisit records that name the first page with the same digest.

A reader that starts inside a file can't know whether ``WARC/1.0`` begins a record or is part
of a payload. So every task reports each place that looks like a record, with the place where
its successor would begin, and follows these chains to the end of its chunk. From the start of each
file, jumps over chunks that double in length then find the place at which each chunk is entered.
What the chain from there reaches is a record; anything else was payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from math import ceil, log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import arrays
from saleslake.session import checkpoint_root, work_dir
from saleslake.sources.files import filesystem

MAGIC = b"WARC/1."
RECORD_END = "\r\n\r\n"
CHUNK_BYTES = 32 << 20
#: A header longer than this isn't taken for one.
HEADER_BYTES = 16 << 20
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

CANDIDATES = "path string, at long, next long, size long, kind string, id string, refers string, digest string, body long, body_bytes long, chunk long, leaves long, number long, before long"


def payload_digest(payload) -> F.Column:
    """SHA-1 in base 32: ten hexadecimal digits at a time are eight digits to the base of 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages``; a NULL html is an empty payload.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest page_id
    is stored (each of its rows, if it is repeated) and the others refer to it.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html").cast("binary")))
    first = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    staged = f"{work_dir(pages.sparkSession, 'warc')}/repeated"
    first.where("n > 1").select("digest", "first").write.parquet(staged)
    repeated = pages.sparkSession.read.parquet(staged)  # of known size, so Spark needn't shuffle pages for a small one
    known = rows.join(repeated, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    body = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        field("WARC-Record-ID", urn("page_id")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        F.when(revisit, field("WARC-Refers-To", urn("first"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length("body").cast("string")),
    )
    records = known.withColumn("body", body).select(F.concat(header, F.lit(RECORD_END), "body").alias("value"))
    records.write.option("lineSep", RECORD_END).text(path)


def follow_chains(places: list[int], successors: list[int]) -> list[tuple[int, int, int]]:
    """(leaves, number, before) of each place: where its chain leaves the chunk, and its number there.

    Chains meet but never part, so they form trees. Places are numbered so that exactly the
    places with numbers from ``number`` to ``number + before`` have this one on their chain.
    """
    index = {at: k for k, at in enumerate(places)}
    onward = [index.get(at) for at in successors]
    before = [0] * len(places)
    for k, up in enumerate(onward):  # successors come later
        if up is not None:
            before[up] += before[k] + 1
    leaves, number, used, total = list(successors), [0] * len(places), [0] * len(places), 0
    for k in reversed(range(len(places))):
        up = onward[k]
        if up is None:
            number[k], total = total, total + before[k] + 1
        else:
            leaves[k], number[k] = leaves[up], number[up] + 1 + used[up]
            used[up] += before[k] + 1
    return list(zip(leaves, number, before, strict=True))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in CANDIDATES.split(", ")]
    for batch in batches:
        for path, start, end, size in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "end", "size")), strict=True):
            store, name = filesystem(path)
            found = []
            with store.open_input_file(name) as file:
                data = file.read_at(min(end + HEADER_BYTES, size) - start, start)
            at, stop = data.find(MAGIC), -1
            while 0 <= at < end - start:
                if stop < at:
                    stop = data.find(b"\r\n\r\n", at)
                if stop < 0:
                    break
                fields = dict(re.findall(rb"\r\n([^:\r\n]+):[ \t]*([^\r\n]*)", data[at:stop]))
                fields = {k.lower(): v.decode("utf-8", "replace").strip() for k, v in fields.items()}
                length = fields.get(b"content-length", "")
                if length.isdecimal():
                    body = start + stop + 4
                    found.append((
                        path, start + at, body + int(length) + 4, size, fields.get(b"warc-type"), fields.get(b"warc-record-id"),
                        fields.get(b"warc-refers-to"), fields.get(b"warc-payload-digest"), body, int(length), start,
                    ))
                at = data.find(MAGIC, at + 1)
            chains = follow_chains([row[1] for row in found], [row[2] for row in found])
            columns = list(zip(*(row + chain for row, chain in zip(found, chains, strict=True)), strict=True)) or [()] * len(names)
            kinds = [pa.string() if " string" in c else pa.int64() for c in CANDIDATES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def candidates(spark: SparkSession, path: str, chunk: int = CHUNK_BYTES) -> DataFrame:
    """Every place in the archives below ``path`` that looks like the start of a record."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", F.col("length").alias("size"))
    parts = files.select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(chunk).cast("long"))).alias("start"))
    parts = parts.select("path", "start", F.least(F.col("start") + chunk, "size").alias("end"), "size")
    return parts.repartition("path", "start").mapInArrow(_candidates, CANDIDATES)


def chunk_entries(found: DataFrame) -> DataFrame:
    """(path, at): the places at which the chain from each file's start enters a chunk, and the file's end."""
    entries = found.select("path").distinct().select("path", F.lit(0).cast("long").alias("at"))
    chunks = found.groupBy("path").agg(F.count_distinct("chunk").alias("n")).agg(F.max("n")).first()[0] or 1
    targets = found.select("path", F.col("leaves").alias("at")).unionByName(entries).distinct()
    jump = found.join(targets, ["path", "at"], "left_semi").select("path", "at", F.col("leaves").alias("next"))
    for n in range(ceil(log2(chunks + 1))):
        both = F.explode(F.array_compact(F.array("at", "next"))).alias("at")
        entries = entries.join(jump, ["path", "at"], "left").select("path", both).distinct().checkpoint()
        if 2 << n <= chunks:
            onward = jump.select("path", F.col("at").alias("next"), F.col("next").alias("after"))
            jump = jump.join(onward, ["path", "next"]).select("path", "at", F.col("after").alias("next")).checkpoint()
    return entries


def reachable(found: DataFrame) -> DataFrame:
    """The candidates that a chain of records from the start of their file leads to.

    Raises ValueError if a chain doesn't end exactly at the end of its file, as a damaged
    archive would otherwise lose the records behind the damage.
    """
    checkpoint_root(found.sparkSession)
    staged = f"{work_dir(found.sparkSession, 'warc')}/candidates"
    found.write.parquet(staged)
    found = found.sparkSession.read.parquet(staged)
    entries = chunk_entries(found)
    ends = found.groupBy("path").agg(F.max("size").alias("at"))
    damaged = ends.join(entries, ["path", "at"], "left_anti").select("path").first()
    if damaged:
        raise ValueError(f"the records of {damaged[0]} don't lead to the end of the file")
    entered = found.join(entries, ["path", "at"], "left_semi").select("path", "chunk", F.col("number").alias("entry"))
    return found.join(entered, ["path", "chunk"]).where(F.col("entry").between(F.col("number"), F.col("number") + F.col("before")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, opened, file = [], [], None, None
        for path, body, left in zip(*(batch.column(c).to_pylist() for c in ("path", "body", "body_bytes")), strict=True):
            if path != opened:
                store, name = filesystem(path)
                opened, file = path, store.open_input_file(name)
            end, digest, size = body + left, hashlib.sha1(), 0
            head = file.read_at(min(left, 64 << 10), body)
            at = body + head.index(b"\r\n\r\n") + 4  # the payload follows the HTTP header
            while at < end:
                block = file.read_at(min(end - at, 4 << 20), at)
                digest.update(block)
                at, size = at + len(block), size + len(block)
            sizes.append(size)
            digests.append(base64.b32encode(digest.digest()).decode())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], names=["id", "payload_bytes", "payload_digest"])


def read_payloads(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every page record.

    Sizes and digests of responses are taken from the stored bytes; a revisit has those of the
    response with its digest.
    """
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    own = records.where("kind = 'response'").select("path", "id", "body", "body_bytes")
    near = own.repartition("path", F.floor(F.col("body") / CHUNK_BYTES)).sortWithinPartitions("path", "body")
    responses = arrays.map_batches(near, _digests, "id string, payload_bytes long, payload_digest string")
    responses = responses.checkpoint()
    sizes = responses.groupBy("payload_digest").agg(F.first("payload_bytes").alias("payload_bytes"))
    again = records.where("kind = 'revisit'").select("id", "refers", F.regexp_replace("digest", "^sha1:", "").alias("payload_digest")).join(sizes, "payload_digest")
    stored = responses.select(number("id").alias("page_id"), "payload_bytes", "payload_digest", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
    return stored.unionByName(again.select(number("id").alias("page_id"), "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), number("refers").alias("refers_to")))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared work folder and describe what they hold."""
    spark = pages.sparkSession
    path = f"{work_dir(spark, 'warc')}/archives"
    write_pages(pages, path)
    return read_payloads(reachable(candidates(spark, path)))
