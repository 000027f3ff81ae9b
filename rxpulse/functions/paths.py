"""Path and URL helpers for lake files and channel links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def channel_from_url(url: Column) -> Column:
    """Text after the last '/': '' after a trailing slash, '@name' kept as is."""
    return F.substring_index(url, "/", -1)


def file_name(path: Column) -> Column:
    """The last path segment."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """The file name without its last extension."""
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def parent_folder(path: Column) -> Column:
    """Name of the folder holding the file ('' when there is none)."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def grandparent_folder(path: Column) -> Column:
    """Name of the folder two levels above the file ('' when there is none)."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*/[^/]*$", 1)


def folder_date(path: Column) -> Column:
    """The folder two levels above the file as a date; NULL when it is no calendar date yyyy-MM-dd."""
    name = grandparent_folder(path)
    return F.when(name.rlike(r"^\d{4}-\d{2}-\d{2}$"), name.try_cast("date"))


def has_extension(path: Column, extensions, case_sensitive: bool = True) -> Column:
    """Whether the file name ends in one of ``extensions`` (given without dots)."""
    name = file_name(path)
    if not case_sensitive:
        name = F.lower(name)
        extensions = [e.lower() for e in extensions]
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | name.endswith("." + ext)
    return cond


def digits_to_long(text: Column) -> Column:
    """The text as a 64-bit integer when it is only ASCII digits and fits, else NULL."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))
