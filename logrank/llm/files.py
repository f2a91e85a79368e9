"""Files that Spark tasks write and read themselves, on any shared file system."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` (a URI or an absolute path) and the path in it."""
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[fs.FileSystem, str, str]:
    """A name in ``folder`` that no other attempt of a task uses: file system, path, URI."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system, path, uri


def one_per_task(files: DataFrame, name: str) -> DataFrame:
    """The listed files dealt out for reading, about one to a task.

    The list is tiny next to the files, so adaptive execution would otherwise
    give all of them to one task. It does not merge an explicit number of partitions.
    """
    return files.repartitionByRange(max(1, files.count()), name)
