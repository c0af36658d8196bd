"""Manifest files, which list the folders of a stored table. Writing a manifest commits a new table version.

Each table has two manifest files that are written alternately. If a write is interrupted, the other remains valid.
"""

import json
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from stablemate.sources import files

MANIFEST_FILES = ("_manifest.0.json", "_manifest.1.json")

# Exceptions that a checksummed file system raises for a partially written file.
_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


class IncompleteTableError(RuntimeError):
    """Raised when a complete table is required, but it is only partially built or its manifest is missing."""


class Manifest(NamedTuple):
    """One version of a table. Each of its ``folders`` is ``<generation>/<partition>``. Version 0 has no schema."""

    version: int = 0
    schema: dict | None = None
    folders: tuple[str, ...] = ()
    is_whole: bool = False


def read_manifests(spark: SparkSession, table_folder: str) -> list[Manifest]:
    """Return the current and previous manifests, if any. Raise if the folder has data but no manifest."""
    file_names = files.list_names(spark, table_folder, "*")
    candidates = (
        _try_read_manifest(spark, f"{table_folder}/{name}")
        for name in MANIFEST_FILES
        if name in file_names
    )
    manifests = sorted(filter(None, candidates), key=lambda manifest: -manifest.version)
    if not manifests and set(file_names) - set(MANIFEST_FILES):
        raise IncompleteTableError(
            f"{table_folder} has no manifest: it is damaged, or is not a table of this lake"
        )
    return manifests


def write_manifest(spark: SparkSession, table_folder: str, manifest: Manifest) -> None:
    """Commit ``manifest`` as the table's current version."""
    files.write_text(
        spark,
        f"{table_folder}/{MANIFEST_FILES[manifest.version % 2]}",
        json.dumps(manifest._asdict()),
    )


def _try_read_manifest(spark: SparkSession, path: str) -> Manifest | None:
    try:
        return Manifest(**json.loads(files.read_text(spark, path) or ""))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
            return None
        raise
