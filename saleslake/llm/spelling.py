"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

The letters of a word are a set of marks (letter, how many of them so far), and one edit changes
two marks at most. The marks are dealt to four sets by hash; two words whose marks differ in two
places at most agree in at least two of the sets. So each word is filed under every pair of sets,
and words that meet anywhere are compared. One edit also leaves the first three or the last three
letters alone, which keeps words apart that are made of the same letters in another order.

The texts are counted first, so all later steps depend on the number of different words only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.llm import arrays
from saleslake.session import checkpoint_root

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word is a variant of another one that occurs at least so many times as often.
DOMINANCE = 5
#: Sets that the marks of a word are dealt to. Two marks touch two of them at most.
SETS = 4
#: Letters at one end of a word that an edit at the other end leaves alone; MIN_LENGTH // 2 at most.
END = 3

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[ord("a") : ord("z") + 1] = True


def letter_runs(texts: arrays.Texts, min_length: int) -> tuple[pa.Array, np.ndarray]:
    """Runs of at least ``min_length`` letters in lower case, and the row of the batch that each is from.

    In UTF-8 the accented letters are all characters that begin with the byte C3.
    """
    data = _LOWER[texts.data]
    lead = data == 0xC3
    inside = _IS_LETTER[data] | lead
    inside[1:] |= lead[:-1]
    row_starts = np.zeros(len(data) + 1, bool)
    row_starts[texts.offsets] = True
    starts = np.flatnonzero(inside & (~np.append(False, inside[:-1]) | row_starts[:-1]))
    ends = np.flatnonzero(inside & (~np.append(inside[1:], False) | row_starts[1:])) + 1
    leads = np.append(0, np.cumsum(lead))
    long_enough = ends - starts - (leads[ends] - leads[starts]) >= min_length
    starts, ends = starts[long_enough], ends[long_enough]
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    letters = data[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    return found, texts.first + np.searchsorted(texts.offsets, starts, side="right") - 1


def words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word) for every run of at least ``min_length`` letters, with A-Z in lower case.

    Accented letters keep their case. NULL and empty texts give no rows; repeated rows count again.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in arrays.text_slices(batch.column("text")):
                found, rows = letter_runs(texts, min_length)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), found], ["doc_id", "word"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("word", T.StringType())])
    return arrays.map_batches(docs.select("doc_id", "text"), find, schema)


def signatures(word: str) -> list[str]:
    """Keys under which a word is filed; words within one edit of each other share one at least."""
    dealt, seen = [""] * SETS, Counter()
    for letter in sorted(word):
        seen[letter] += 1
        mark = f"{letter}{seen[letter]}"
        dealt[crc32(mark.encode()) % SETS] += mark
    kept = [f"{a}{b} {dealt[a]} {dealt[b]} " for a, b in combinations(range(SETS), SETS - 2)]
    return [key + end for key in kept for end in ("<" + word[:END], ">" + word[-END:])]


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [signatures(w) for w in batch.column("word").to_pylist()]
        rows = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
        yield pa.RecordBatch.from_arrays([batch.column("word").take(rows), batch.column("n").take(rows), pa.array([k for own in keys for k in own], pa.string())], ["word", "n", "key"])


def near_words(counted: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of words within one edit, both ways round."""
    filed = counted.select("word", "n").mapInArrow(_filed, "word string, n long, key string").select("word", "n", F.xxhash64("key").alias("signature"))
    other = filed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    one_edit = F.levenshtein("word", "near", 1) == 1
    pairs = filed.join(other, "signature").where((F.col("word") < F.col("near")) & one_edit)
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with ``root``, the end of the chain of forms; the word itself if it has none.

    Each round replaces the end reached by the end that this one has reached, so a chain of n
    words needs about log2(n) rounds. Counts grow along a chain, so there are no circles.
    """
    checkpoint_root(forms.sparkSession)
    reached = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = step.select("word", "root")
        if step.where("moved").isEmpty():
            return forms.join(reached, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variants(found: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word that occurs often enough in ``found`` (word).

    ``n_near`` counts the words within one edit. ``form`` is the most frequent of them (of equally
    frequent ones the first in code-point order) if it is ``DOMINANCE`` times as frequent, else NULL.
    ``root`` is where the forms lead. NULL words are left out, and no words give no rows.
    """
    if min_length < 2 * END:
        raise ValueError(f"words must have at least {2 * END} letters")
    checkpoint_root(found.sparkSession)
    counted = found.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.where(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= DOMINANCE * F.col("n")
    forms = counted.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    return with_roots(forms.checkpoint()).select("word", "form", "root", "n", "n_near", "form_n")
