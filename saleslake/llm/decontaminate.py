"""Find benchmark questions in documents, also with other numbers, names and units.

Words are folded to a template: numbers, units after a number and capitalised words inside a
sentence become typed placeholders, all else is compared in lower case without punctuation
around it. Windows of template words are joined by hash. A window counts if its slots are
consistent: the same benchmark value always stands against the same document value, and the
other way round.

Windows of the plain words are joined as well, whatever they hold, so every question that stands
in a document word for word is found: also one made of numbers or names. A question of fewer than
``LEAST_WORDS`` words counts only where it stands as a whole sentence or line, so that ``the`` doesn't match
every text. From a capital to a question mark, two words or more are a sentence wherever they stand.

A Bloom filter of fixed size over the benchmark's windows goes to the tasks first, so only
documents' windows that may match are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm import arrays

WINDOW = 13
#: Shorter questions are looked for as a whole; with fewer words than this only word for word.
LEAST_WORDS = 5
#: Bits of the filter (4 MB); a larger benchmark lets more windows through to the join.
FILTER_BITS = 1 << 25
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr hrs hour hours minute minutes second seconds day days week weeks "
    "month months year years meter meters metre metres mile miles kilometer kilometers kilometre kilometres gram grams kilogram kilograms "
    "pound pounds dollar dollars euro euros cent cents percent degree degrees inch inches foot feet liter liters litre litres"
).split()

NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
_SPACE_OR_MARK = np.zeros(256, bool)
_SPACE_OR_MARK[:128] = [not chr(k).isalnum() for k in range(128)]
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?:;\"\n|"]] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[ord("0") : ord("9") + 1] = True


def _fold(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes in lower case (ASCII and the Latin letters from À to Þ), and which were capitals."""
    after = np.zeros(len(data), bool)
    after[1:] = data[:-1] == 0xC3
    accented = after & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    plain = (data >= ord("A")) & (data <= ord("Z"))
    capital = plain.copy()
    capital[:-1] |= accented[1:]
    return data + np.uint8(32) * (plain | accented), capital


class Template(NamedTuple):
    """The words of some texts. ``rows`` and ``opening`` have one more entry for the end of all words."""

    value: np.ndarray  #: the word's hash, or its placeholder
    own: np.ndarray  #: the word's hash
    rows: np.ndarray  #: first word of each text
    opening: np.ndarray  #: whether a sentence or line begins at the word
    capital: np.ndarray  #: whether it begins with a capital
    asks: np.ndarray  #: whether a question mark follows it

    def sentences(self, at: np.ndarray, size: int) -> np.ndarray:
        """Which of the windows are a whole sentence or line."""
        question = self.capital[at] & self.asks[at + size - 1] & (size > 1)
        return (self.opening[at] | question) & self.opening[at + size]


def template(texts: arrays.Texts) -> Template:
    data, capital = _fold(texts.data)
    spans = arrays.words(texts)
    solid = np.flatnonzero(~_SPACE_OR_MARK[data])
    first, last = np.searchsorted(solid, spans.starts), np.searchsorted(solid, spans.ends)
    full = last > first
    rows = np.concatenate([[0], np.cumsum(full)])[spans.rows]
    first, last, before = first[full], last[full], spans.starts[full]
    starts, ends = (solid[first], solid[last - 1] + 1) if len(first) else (first, last)
    own = arrays.range_hashes(arrays.byte_sums(data), starts, ends)
    digits = np.concatenate([[0], np.cumsum(_DIGITS[data])])
    number = digits[ends] > digits[starts]
    follows = np.zeros(len(starts), bool)
    follows[1:] = number[:-1]
    opening = np.zeros(len(starts), bool)
    opening[rows[:-1][rows[:-1] < len(starts)]] = True
    closing = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
    opening[1:] |= closing[before[1:]] > closing[ends[:-1]]
    value = np.where(capital[starts] & ~opening, NAME, own)
    value[follows & np.isin(own, _UNIT_HASHES)] = UNIT
    value[number] = NUMBER
    follow = np.minimum(np.append(before[1:], len(data)), np.repeat(texts.offsets[1:], np.diff(rows)))
    marks = np.concatenate([[0], np.cumsum(data == ord("?"))])
    return Template(value, own, rows, np.append(opening, True), capital[starts], marks[follow] > marks[ends])


def _hash_words(names: list[str]) -> np.ndarray:
    (texts,) = arrays.text_slices(pa.array([" ".join(names)]))
    spans = arrays.words(texts)
    return arrays.range_hashes(arrays.byte_sums(texts.data), spans.starts, spans.ends)


_UNIT_HASHES = _hash_words(UNITS)


def _windows(texts: arrays.Texts, sizes: list[int], whole: bool, keep=None) -> Iterator[tuple[int, int, list[int], int | None]]:
    """(row, hash, slot values, template) of all windows, by template and by plain words.

    Templates must hold words in at least half of their places. A window of plain words has no
    slots; ``template`` is the hash by which it is found as a template too, if there is one.
    """
    words = template(texts)
    value, own, rows = words.value, words.own, words.rows
    slots = np.concatenate([[0], np.cumsum(value <= UNIT)])
    for size in sizes:
        typed, at = arrays.window_hashes(value, rows, size)
        plain = arrays.mix(arrays.window_hashes(own, rows, size)[0])  # mixed again to differ from templates
        row = np.searchsorted(rows, at, side="right") - 1
        good = (2 * (slots[at + size] - slots[at]) <= size) & (size >= LEAST_WORDS)
        fits = np.diff(rows)[row] == size if whole and size < WINDOW else np.ones(len(at), bool)
        if size < LEAST_WORDS:
            fits &= words.sentences(at, size)
        wanted = lambda hashes: fits if keep is None else fits & keep(hashes)
        for k in np.flatnonzero(good & wanted(typed)):
            part = slice(at[k], at[k] + size)
            yield int(row[k]), int(typed[k].view(np.int64)), own[part][value[part] <= UNIT].view(np.int64).tolist(), None
        for k in np.flatnonzero(wanted(plain)):
            yield int(row[k]), int(plain[k].view(np.int64)), [], int(typed[k].view(np.int64)) if good[k] else None


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes % np.uint64(FILTER_BITS)).astype(np.int64), ((hashes >> np.uint64(32)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _columns(found: list[tuple[int, int, list[int], int | None]]) -> list[pa.Array]:
    """Hashes, slot values and templates of windows."""
    return [pa.array([window[k] for window in found], kind) for k, kind in ((1, pa.int64()), (2, pa.list_(pa.int64())), (3, pa.int64()))]


def benchmark_windows(benchmark: DataFrame, sizes: list[int]) -> DataFrame:
    """item_id, hash, slot values and template of every window of the benchmark."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in arrays.text_slices(batch.column("text")):
                found = list(_windows(texts, sizes, whole=True))
                ids = batch.column("item_id").take(pa.array([texts.first + r for r, *_ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *_columns(found)], names=["item_id", "hash", "asked", "asked_template"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return arrays.map_batches(benchmark.select("item_id", "text"), rows, f"item_id {kind}, hash long, asked array<long>, asked_template long")


def window_sizes(benchmark: DataFrame) -> list[int]:
    """``WINDOW`` and the lengths of the shorter questions: at most ``WINDOW`` numbers."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in arrays.text_slices(batch.column("text")):
                yield pa.RecordBatch.from_pydict({"n": pa.array(np.diff(template(texts).rows), pa.int64())})

    short = arrays.map_batches(benchmark.select("text"), lengths, "n long").where(F.col("n").between(1, WINDOW - 1)).distinct()
    return [WINDOW, *sorted(r[0] for r in short.collect())]


def window_filter(windows: DataFrame) -> np.ndarray:
    """Bloom filter over the window hashes, put together by Spark as 64-bit parts."""
    first, second = F.pmod("hash", F.lit(FILTER_BITS)), F.pmod(F.shiftrightunsigned("hash", 32), F.lit(FILTER_BITS))
    bit = windows.select(F.explode(F.array(first, second)).alias("bit"))
    parts = bit.groupBy(F.shiftright("bit", 6).alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[parts["part"].to_numpy(np.int64)] = parts["bits"]
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, text_md5, item_id and n_windows for every document that holds windows of an item.

    Rows without text or with fewer words than the shortest question never match; an empty
    benchmark matches nothing. Repeated documents are found each under its own id.
    """
    sizes = window_sizes(benchmark)
    asked = benchmark_windows(benchmark, sizes)
    known = documents.sparkSession.sparkContext.broadcast(np.packbits(window_filter(asked)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(known.value).view(bool)

        def keep(hashes: np.ndarray) -> np.ndarray:
            a, b = _bits(hashes)
            return table[a] & table[b]

        for batch in batches:
            for texts in arrays.text_slices(batch.column("text")):
                found = list(_windows(texts, sizes, whole=False, keep=keep))
                digest = {r: hashlib.md5(texts.data[texts.offsets[r] : texts.offsets[r + 1]].tobytes()).hexdigest() for r in {r for r, *_ in found}}
                ids = batch.column("doc_id").take(pa.array([texts.first + r for r, *_ in found], pa.int64()))
                columns = [ids, pa.array([digest[r] for r, *_ in found], pa.string()), *_columns(found)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_md5", "hash", "found", "found_template"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    hits = arrays.map_batches(documents.select("doc_id", "text"), rows, f"doc_id {kind}, text_md5 string, hash long, found array<long>, found_template long")
    kinds = lambda column: F.size(F.array_distinct(column))
    pairs = kinds(F.arrays_zip("asked", "found"))
    consistent = (pairs == kinds("asked")) & (pairs == kinds("found"))
    once = F.coalesce(F.col("asked_template") != F.col("found_template"), F.lit(True))  # equal templates are counted by their own rows
    return hits.join(asked, "hash").where(consistent & once).groupBy("doc_id", "text_md5", "item_id").agg(F.count("*").alias("n_windows"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text holds no benchmark question."""
    found = matches(documents, benchmark).select(F.col("text_md5").alias("found_md5")).distinct()
    return documents.join(found, F.md5(documents["text"]) == found["found_md5"], "left_anti")
