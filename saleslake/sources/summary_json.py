"""The dashboard export: JSON Lines files of the gold daily sales summary.

Exports are written sorted into ``part-*`` files beside ``_SUCCESS`` and ``.crc`` side files.
Reading keeps each line's file and 1-based line number so rows stay identifiable. The
export is small by design (one row per date, channel, category and currency), so each part
file is read whole and split into lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from saleslake.sources.zones import file_path

LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_export_lines(spark: SparkSession, folder: str, relative_to: str | None = None) -> DataFrame:
    """(path, line_no, line) for every line of the ``part-*`` files of an export folder.

    A missing folder gives no rows.
    """
    try:
        files = spark.read.text(folder, wholetext=True, pathGlobFilter="part-*")
        files = files.select(file_path(relative_to).alias("path"), "value")
        files.schema  # resolves the folder now, so a missing one is caught here
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LINES_SCHEMA)
        raise
    lines = files.select("path", F.posexplode(F.split("value", r"\r?\n", -1)).alias("pos", "line"))
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
