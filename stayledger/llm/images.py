"""Storage for large blobs, such as a serialized graph or trie, written once and read by many tasks."""

from dataclasses import dataclass
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


@dataclass(frozen=True)
class ImageStore:
    """Stores each blob once as a file in a shared ``folder``, so that rows carry only a handle.

    Without a folder, the handle is the blob itself and is inlined in every row that references it.
    """

    folder: str | None

    @classmethod
    def at(cls, uri: str) -> "ImageStore":
        """Create a store at ``uri``, which must be accessible to all executors.

        Falls back to inline blobs if the URI has no scheme or Arrow cannot open it.
        """
        try:
            _resolve(uri)
        except (OSError, pa.ArrowException):
            return cls(None)
        return cls(uri if urlparse(uri).scheme else None)

    def put(self, blob: bytes) -> bytes:
        if not self.folder:
            return blob
        filesystem, folder = _resolve(self.folder)
        # Use a unique name per task attempt: only the file referenced by a committed row is read.
        filename = uuid4().hex
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(f"{folder}/{filename}") as stream:
            stream.write(blob)
        return filename.encode()

    def get(self, handle: bytes) -> np.ndarray:
        """Return the bytes of a blob. Files on a local filesystem are memory-mapped."""
        if not self.folder:
            return np.frombuffer(handle, np.uint8)
        filesystem, folder = _resolve(self.folder)
        path = f"{folder}/{handle.decode()}"
        if isinstance(filesystem, LocalFileSystem):
            return np.asarray(np.memmap(path, mode="r"))
        with filesystem.open_input_file(path) as stream:
            return np.frombuffer(stream.read_buffer(), np.uint8)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    parsed_uri = urlparse(uri)
    if parsed_uri.scheme == "file":
        return LocalFileSystem(), parsed_uri.path
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
