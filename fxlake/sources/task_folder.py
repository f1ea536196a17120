"""Folder access from Python tasks on the executors, using Arrow's file systems."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs

from fxlake.sources.folders import Folder


@dataclass(frozen=True)
class SerializableFolder:
    """A folder reference that can be serialized and sent to executors."""

    store: fs.FileSystem
    root: str

    @classmethod
    def of(cls, folder: Folder) -> SerializableFolder:
        """Resolve an existing folder to its Arrow file system and path."""
        uri = quote(folder.uri(), safe="/:@")
        if urlsplit(uri).scheme != "s3a":
            return cls(*fs.FileSystem.from_uri(uri))
        s3_fs = fs.S3FileSystem(
            endpoint_override=folder.setting("fs.s3a.endpoint"),
            access_key=folder.setting("fs.s3a.access.key"),
            secret_key=folder.setting("fs.s3a.secret.key"),
            region=folder.setting("fs.s3a.endpoint.region"),
            scheme=(
                "http"
                if folder.setting("fs.s3a.connection.ssl.enabled") == "false"
                else None
            ),
        )
        return cls(s3_fs, folder.uri().removeprefix("s3a://"))

    @classmethod
    def created(cls, folder: Folder) -> SerializableFolder:
        """Create the folder if it does not exist, then resolve it with ``of``."""
        folder.create()
        return cls.of(folder)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self.store.open_input_file(posixpath.join(self.root, name))

    @contextmanager
    def open_new(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it to ``name`` only if the block succeeds."""
        path = posixpath.join(self.root, name)
        parent = posixpath.dirname(path)
        temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}")
        self.store.create_dir(parent)
        try:
            with self.store.open_output_stream(temp_path) as stream:
                yield stream
            self.store.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                self.store.delete_file(temp_path)
            raise

    def data_files(self, name: str) -> list[str]:
        """Return the sorted file paths in a subfolder, excluding hidden files and markers."""
        selector = fs.FileSelector(
            posixpath.join(self.root, name), allow_not_found=True
        )
        entries = self.store.get_file_info(selector)
        return sorted(
            entry.path
            for entry in entries
            if not entry.base_name.startswith((".", "_"))
        )
