"""Quality rules kept as a ledger of failure bits, judged later by versioned policies.

Every rule is evaluated once per document and leaves one bit in ``failed`` and its
measurement in a column of its own. A policy is a set of rules; whether it keeps a document
is a bitwise test on the ledger, and so is what a policy would keep without one of its
rules. Texts are never read again for a new policy. All of it is DataFrame functions.

Words are runs of characters other than ASCII white space. A NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
A_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

#: Rule name to its failure condition over the measurements; the position is the bit.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    "odd_word_length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
    "shouting": lambda: 10 * F.col("n_upper") > 3 * F.col("word_chars"),
}
BASE_RULES = ("too_few_words", "repeated_words")
#: Policy versions; a published version never changes.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": BASE_RULES,
    "v2": tuple(RULES),
}


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is evaluated once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def mask(rules: Sequence[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def repeated_words(words: Column, size: int = 3) -> Column:
    """Number of words inside windows of ``size`` words that occur twice or more.

    Window hashes are sorted with their positions, so equal windows are neighbours; the
    positions of repeated windows, sorted again, give the words that they cover.
    """

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - x, F.lit(size))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeats(ranked: Column) -> Column:
        same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
        twice = F.filter(ranked, lambda x, i: same(x, F.get(ranked, i - 1)) | same(x, F.get(ranked, i + 1)))
        return bound(F.sort_array(twice["i"]), covered)

    def windows(hashes: Column) -> Column:
        ids = F.sequence(F.lit(0), F.size(hashes) - size)
        parts = lambda i: [F.get(hashes, i + k) for k in range(size)]
        ranked = F.sort_array(F.transform(ids, lambda i: F.struct(F.xxhash64(*parts(i)).alias("h"), i.alias("i"))))
        return F.when(F.size(hashes) < size, F.lit(0).cast("long")).otherwise(bound(ranked, repeats))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), windows)


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements that the rules use, one row for each document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    solid = F.translate(text, SPACES, "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(A_WORD))
    words = F.filter(F.split(text, SPACE_RUN), lambda w: w != "")
    counted = documents.select(
        "doc_id",
        bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        bound(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        F.length(solid).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(solid, r"\P{Lu}+", "")).cast("long").alias("n_upper"),
    )
    return counted.select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_upper")


def ledger(documents: DataFrame) -> DataFrame:
    """The measurements and ``failed``: bit k is set if the k-th rule of ``RULES`` fails."""
    bits = [F.when(rule(), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(documents).withColumn("failed", total)


def passes(policy: str | Sequence[str]) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    rules = POLICIES[policy] if isinstance(policy, str) else policy
    return F.col("failed").bitwiseAND(mask(rules)) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of the policy: documents failing it, and those that only it rejects.

    Rows are first counted by their bits, so whatever the input's size a few dozen rows
    remain for the comparison.
    """
    rules = POLICIES[policy]
    by_bits = entries.groupBy(F.col("failed").bitwiseAND(mask(rules)).alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in rules]))
    rows = by_bits.select("bits", "count", each.alias("r")).select("bits", "count", "r.*")
    hits = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).alias
    return rows.groupBy("rule").agg(hits(F.col("bits").bitwiseAND(F.col("bit")) != 0)("n_failed"), hits(F.col("bits") == F.col("bit"))("n_only_this"))
