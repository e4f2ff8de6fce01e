"""Reproducible Bernoulli sampling of rows.

Every row is kept independently with probability ``fraction``. The draw for a row depends
only on the seed, the row's content and its index among identical copies, so the sample
does not depend on partitioning. Copies are counted by an aggregate (never by a window
over one group), and a group of very many copies is drawn in chunks of bounded size
spread over tasks, so no task handles more than one chunk's worth of copies at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 4096
_MANTISSA = (1 << 53) - 1


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, chunk: int = CHUNK) -> DataFrame:
    cols = df.columns
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    counts = counts.withColumn("__h", F.xxhash64(*[F.col(c) for c in cols]))
    chunks = counts.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("__copies") - 1) / chunk)))
    )
    chunks = chunks.repartition(F.col("__h"), F.col("__chunk"))
    lo = F.col("__chunk") * chunk + 1
    hi = F.least(F.col("__copies"), (F.col("__chunk") + 1) * chunk)
    threshold = F.lit(int(fraction * (1 << 53)))

    def kept(acc, i):
        u = F.xxhash64(F.lit(seed), F.col("__h"), i).bitwiseAND(F.lit(_MANTISSA))
        return acc + F.when(u < threshold, 1).otherwise(0)

    drawn = chunks.withColumn("__k", F.aggregate(F.sequence(lo, hi), F.lit(0), kept))
    out = drawn.where(F.col("__k") > 0).withColumn("__row", F.explode(F.array_repeat(F.struct(*cols), F.col("__k"))))
    return out.select("__row.*")
