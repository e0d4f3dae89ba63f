"""Files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyarrow import fs


class SharedFolder:
    """A folder given by path or URI, reached from every task through Arrow's file systems.

    Each attempt of a task writes a file with a name of its own; the rows that the task returns
    name the file, so Spark's commit of these rows decides which attempt counts.
    """

    def __init__(self, uri: str):
        self.system, self.path = fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")

    def create(self, stem: str, suffix: str):
        """A new file's name and its open stream."""
        self.system.create_dir(self.path, recursive=True)
        name = f"{stem}-{uuid.uuid4().hex}{suffix}"
        return name, self.system.open_output_stream(f"{self.path}/{name}", compression=None)

    def open(self, name: str):
        return self.system.open_input_file(f"{self.path}/{name}")
