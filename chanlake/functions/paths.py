"""Keys read from stored file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slash_path(path: Column) -> Column:
    """The path with backslashes read as ``/``."""
    return F.regexp_replace(path, r"\\", "/")


def parent_dir_name(path: Column) -> Column:
    """Name of the directory holding the file, NULL for a bare file name."""
    parts = F.split(slash_path(path), "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def file_name(path: Column) -> Column:
    """Last path component."""
    return F.element_at(F.split(slash_path(path), "/"), -1)


def file_stem(path: Column) -> Column:
    """File name before its last ``.``; the whole name when it has no dot."""
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def numeric_stem(path: Column) -> Column:
    """The file stem as a bigint when it is only ASCII digits, else NULL."""
    stem = file_stem(path)
    return F.when(stem.rlike(r"^[0-9]+$"), stem.try_cast("long"))


def image_channel(path: Column) -> Column:
    """The folder right below the first folder ``images`` of a path; ``''`` when the file is in none."""
    return F.regexp_extract(slash_path(path), "(?:^|/)images/([^/]+)/", 1)
