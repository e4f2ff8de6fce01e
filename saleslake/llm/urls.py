"""Judge urls by a few rules and a long list of blocked sites and pages.

The list is packed into a cascade of Bloom filters. The first one holds the listed keys; some other
keys pass it by accident, and as all urls of the corpus are known, so are these keys. The second
filter holds them, the third the listed keys that pass the second, and so on until nobody passes
by accident. Within the corpus the cascade therefore answers exactly, though it holds only a few
bits for a listed key, and the pages are judged where they lie, without joining them to the list.

Keys are dealt by hash to shards with a cascade each, so a task builds one in bounded memory. What
tasks get at once is bounded too: a cascade that is larger is applied in several passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.arrays import mix
from saleslake.session import work_dir

#: Keys of the corpus in one shard, about.
SHARD_KEYS = 1 << 18
#: Bytes of filters that tasks hold at once.
PASS_BYTES = 32 << 20

ALLOW, BLOCK = "allow", "block"
CASCADE = "shard long, hashes array<int>, filters array<binary>"
#: Bytes of a key's digest.
DIGEST = 16


class Rule(NamedTuple):
    """A verdict on a host and its subdomains, for all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The rule (rule, verdict) that fits an url and has the longest text, else NULL."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host))):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        fitting.append(F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule: string, verdict: string>")


def digest(host: Column, path: Column) -> Column:
    """Digest of a host and path; the host's length keeps ("ab", "/") and ("a", "b/") apart."""
    return F.unhex(F.md5(F.concat(F.length(host).cast("string"), F.lit(" "), host, path).cast("binary")))


def keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Digests of all that could be listed to block an url.

    These are the host and its parent domains with up to ``labels`` parts, each with the path
    and with the path's first folders, up to ``folders`` of them.
    """
    parts, steps = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    tops = F.filter(F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.lit(folders))), lambda n: n > 0)
    paths = F.array_union(F.transform(tops, lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))), F.array(path))
    return F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: digest(d, p))))


def _passes(digests: np.ndarray, level: int, hashes: int, bits: np.ndarray) -> np.ndarray:
    """Whether each digest (two uint64) is in the Bloom filter of a level, accidents included."""
    places = _places(digests, level, hashes, 8 * len(bits))
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(1)


def _places(digests: np.ndarray, level: int, hashes: int, n_bits: int) -> np.ndarray:
    first, step = mix(digests + np.uint64(level)).T
    return ((first[:, None] + np.arange(hashes, dtype=np.uint64) * (step[:, None] | np.uint64(1))) % np.uint64(n_bits)).astype(np.int64)


def build_levels(listed: np.ndarray, others: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Filters (hashes, bits) that tell listed digests from others; digests are pairs of uint64."""
    levels, inside, outside = [], listed, others
    while len(inside):
        accidents = 0.5 if levels else min(0.5, len(inside) / max(1, len(outside)))
        hashes = max(1, round(-log2(accidents)))
        bits = np.zeros(8 * ceil(len(inside) * -log(accidents) / log(2) ** 2 / 64), np.uint8)
        places = _places(inside, len(levels), hashes, 8 * len(bits)).ravel()
        np.bitwise_or.at(bits, places >> 3, np.uint8(1) << (places & 7).astype(np.uint8))
        levels.append((hashes, bits))
        inside, outside = outside[_passes(outside, len(levels) - 1, hashes, bits)], inside
    return levels


def in_cascade(digests: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Whether each digest is listed: the first filter that it isn't in decides."""
    listed = np.full(len(digests), len(levels) % 2 == 1)
    open_rows = np.arange(len(digests))
    for level, (hashes, bits) in enumerate(levels):
        passing = _passes(digests[open_rows], level, hashes, bits)
        listed[open_rows[~passing]] = level % 2 == 1
        open_rows = open_rows[passing]
    return listed


def _numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _build(shard: pa.Table) -> pa.Table:
    listed = shard.column("listed").to_numpy()
    digests = _numbers(shard.column("key"))
    levels = build_levels(digests[listed], digests[~listed])
    rows = [{"shard": shard.column("shard")[0].as_py(), "hashes": [h for h, _ in levels], "filters": [b.tobytes() for _, b in levels]}] if levels else []
    return pa.Table.from_pylist(rows, pa.schema([("shard", pa.int64()), ("hashes", pa.list_(pa.int32())), ("filters", pa.list_(pa.binary()))]))


def _shard_of(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards))


def cascade(corpus: DataFrame, listed: DataFrame, shards: int) -> DataFrame:
    """Filters (shard, hashes, filters) that tell listed keys (key) among all keys of the corpus (key)."""
    both = corpus.select("key", F.lit(True).alias("seen"), F.lit(False).alias("listed"))
    both = both.unionByName(listed.select("key", F.lit(False).alias("seen"), F.lit(True).alias("listed")))
    known = both.groupBy("key").agg(F.max("seen").alias("seen"), F.max("listed").alias("listed")).where("seen")
    return known.withColumn("shard", _shard_of(F.col("key"), shards)).groupBy("shard").applyInArrow(_build, CASCADE)


def _look_up(filters: dict[int, list[tuple[int, np.ndarray]]]):
    """Sets ``listed`` where one of a row's keys is in the filters of the key's shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("keys")
            rows = np.repeat(np.arange(len(batch)), found.value_lengths().to_numpy())
            digests, shards = _numbers(found.flatten()), batch.column("shards").flatten().to_numpy()
            listed = batch.column("listed").to_numpy(zero_copy_only=False).copy()
            by_shard = np.argsort(shards, kind="stable")
            present, starts = np.unique(shards[by_shard], return_index=True)
            for shard, own in zip(present, np.split(by_shard, starts[1:]), strict=True):
                if shard in filters:
                    listed[rows[own[in_cascade(digests[own], filters[shard])]]] = True
            columns = [pa.array(listed) if name == "listed" else batch.column(name) for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return run


def judge(pages: DataFrame, rules: list[Rule], listed: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url).

    The longest rule that fits decides. Without one, an url is blocked if ``listed`` (host, path)
    holds it: a path that ends in ``/`` lists all below it on the host and its subdomains, another
    one lists a single page there. NULL urls and those without ``://`` have an empty host and path,
    which only an equally empty entry lists. NULL entries list nothing. Repeated rows stay.
    """
    spark = pages.sparkSession
    folder = work_dir(spark, "urls")
    listed = listed.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select("host", "path")
    reach = listed.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    urls.withColumn("keys", keys(F.col("host"), F.col("path"), reach[0] or 1, reach[1] or 0)).write.parquet(f"{folder}/urls")
    rows = spark.read.parquet(f"{folder}/urls")
    corpus = rows.select(F.explode("keys").alias("key")).distinct()
    shards = corpus.count() // SHARD_KEYS + 1
    cascade(corpus, listed.select(digest(F.col("host"), F.col("path")).alias("key")), shards).write.parquet(f"{folder}/cascade")
    filters = spark.read.parquet(f"{folder}/cascade")
    size = filters.agg(F.sum(F.aggregate("filters", F.lit(0), lambda n, f: n + F.octet_length(f)))).first()[0] or 0
    rows = rows.withColumns({"shards": F.transform("keys", lambda k: _shard_of(k, shards)), "listed": F.lit(False)})
    passes = ceil(size / PASS_BYTES)
    for number in range(passes):
        part = {r["shard"]: [(h, np.frombuffer(f, np.uint8)) for h, f in zip(r["hashes"], r["filters"], strict=True)] for r in filters.where(F.col("shard") % passes == number).collect()}
        rows = rows.mapInArrow(_look_up(part), rows.schema)
        if passes > 1:
            rows.write.parquet(f"{folder}/pass-{number}")
            rows = spark.read.parquet(f"{folder}/pass-{number}")
    verdict = F.coalesce("rule.verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW))
    return rows.select("page_id", "host", "path", F.col("rule.rule").alias("rule"), verdict.alias("verdict"))
