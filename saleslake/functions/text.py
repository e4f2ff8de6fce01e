"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITESPACE_EDGES = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Trim white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c), WHITESPACE_EDGES, "")


def is_blank(c: Column | str) -> Column:
    """NULL, empty or white space only."""
    return _col(c).isNull() | (strip(c) == "")


def clean_id(c: Column | str) -> Column:
    """Trimmed, upper-cased id; empty becomes NULL."""
    s = F.upper(strip(c))
    return F.when(s != "", s)


def url_path(c: Column | str) -> Column:
    """The part of a URL before the first '?'."""
    return F.substring_index(_col(c), "?", 1)


def _normalize_term(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


@F.pandas_udf(T.StringType())
def _normalize_terms(values: pd.Series) -> pd.Series:
    return values.map(_normalize_term)


def search_term(c: Column | str) -> Column:
    """NFKC-normalized, lower-cased search text with white space collapsed; '' for none.

    Spark has no NFKC normalization, so this one step runs as an Arrow-batched pandas UDF.
    """
    return _normalize_terms(_col(c))


def json_object(line: Column) -> Column:
    """The line as VARIANT if it is one whole JSON object, else NULL.

    The parser stops after the first value, so text behind it shows only when the line is put
    inside an array and inside an object: both must parse as well.
    """
    v = F.try_parse_json(line)
    inside = [F.try_parse_json(F.concat(F.lit(a), line, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"x":', "}"))]
    return F.when(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")) & inside[0] & inside[1], v)
