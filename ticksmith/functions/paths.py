"""Parts of a landed tick file path 'data/<ticker>/<yyyy-MM-dd>.csv'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ticker_from_path(path: Column) -> Column:
    """The folder between 'data/' and the next '/', exactly as written (case, dots kept)."""
    return F.regexp_extract(path, r"(?:^|/)data/([^/]*)/", 1)


def file_name_from_path(path: Column) -> Column:
    """Last path element."""
    return F.element_at(F.split(path, "/"), -1)
