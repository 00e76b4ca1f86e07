"""Binary files that tasks write themselves, on any storage that Arrow can reach.

Spark has no writer for such formats.  Every task attempt writes files of its
own, under names no other attempt uses, and returns a row for each finished
file.  Those rows, stored as a table, say which files count: what a failed or
repeated attempt left behind is never listed.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark import TaskContext


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "/", path))


def new_file(folder: str, suffix: str) -> str:
    """A path in ``folder`` for the running task attempt alone."""
    return f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"


def create(path: str):
    """A stream that writes a new file at ``path``, with its folder where one is needed."""
    system, plain = storage(path)
    system.create_dir(plain.rpartition("/")[0], recursive=True)
    return system.open_output_stream(plain, compression=None)
