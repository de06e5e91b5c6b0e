"""Folders whose content is replaced as a whole, without deleting anything.

Every write goes to a new folder under ``versions``. When it is complete, an
empty file under ``current`` names it; the one with the highest number counts.
Readers therefore see the old content or the new, never a mixture, and an
earlier version stays until its owner removes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from revlens.sources.files import child_names, create_empty


def write_version(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version of ``folder``, make it the current one and return its path."""
    folder, name = folder.rstrip("/"), uuid.uuid4().hex
    path = f"{folder}/versions/{name}"
    write(path)
    number = max([int(n.split("-")[0]) for n in child_names(spark, f"{folder}/current")], default=0) + 1
    create_empty(spark, f"{folder}/current/{number:09d}-{name}")
    return path


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the current version, None if nothing was written yet."""
    folder = folder.rstrip("/")
    names = child_names(spark, f"{folder}/current")
    return f"{folder}/versions/{max(names).split('-')[1]}" if names else None
