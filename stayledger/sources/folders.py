"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Matches the string form of a Hadoop FileStatus, for both directories and files.
_FILE_STATUS_PATTERN = r"\{path=(.*?); isDirectory=(?:true|false; length=(\d+));"


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._arrays = spark._jvm.org.apache.commons.lang3.ArrayUtils
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def names_like(self, pattern: str, subfolder: str = "") -> list[str]:
        """Return the sorted names in a subfolder that match a regular expression."""
        if not self.has(subfolder):
            return []
        statuses = self._files.listStatus(self._resolve(subfolder))
        # Fetch as one string to avoid a Py4J call per entry; a stream's folder can hold many thousands.
        paths = self._arrays.toString(self._hadoop.FileUtil.stat2Paths(statuses))
        return sorted(re.findall(rf"/({pattern})(?=,|}}$)", paths))

    def file_sizes(self) -> dict[str, int]:
        """Recursively list the files at this location, including hidden ones, as sizes by path."""
        sizes = {}
        pending_dirs = [self._resolve("")]
        fs = _without_checksums(self._files)
        while pending_dirs:
            listing = self._arrays.toString(fs.listStatus(pending_dirs.pop()))
            for path, size in re.findall(_FILE_STATUS_PATTERN, listing, re.DOTALL):
                if size:
                    sizes[path] = int(size)
                else:
                    pending_dirs.append(self._hadoop.Path(path))
        return sizes

    def describe(self, name: str) -> str:
        """Return a fingerprint string that changes when the files at or below ``name`` change."""
        listing = self._arrays.toString(self._files.listStatus(self._resolve(name)))
        mtimes = re.findall(
            r"path=(.*?); isDirectory=.*?modification_time=(\d+)", listing
        )
        summary = self._files.getContentSummary(self._resolve(name))
        return f"{sorted(mtimes)} {summary.getFileCount()} {summary.getLength()}"

    def qualified(self, name: str = "") -> str:
        """Return the fully qualified path, in the same form as :meth:`file_sizes`."""
        return self._files.makeQualified(self._resolve(name)).toString()

    def copy_here(self, source_path: str, name: str) -> str | None:
        """Copy a file from any file system to a new ``name`` in this folder.

        Return the qualified destination path, or None if the source cannot be opened.
        """
        source = self._hadoop.Path(source_path)
        hadoop_conf = self._files.getConf()
        source_fs = _without_checksums(source.getFileSystem(hadoop_conf))
        try:
            source_fs.open(source).close()
        except Py4JJavaError:
            return None
        copy_args = source_fs, source, self._files, self._resolve(name)
        delete_source = overwrite = False
        self._hadoop.FileUtil.copy(*copy_args, delete_source, overwrite, hadoop_conf)
        return self.qualified(name)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` instead of overwriting."""
        temp_path = self._resolve(f"{name}.{uuid4().hex}.pending")
        final_path = self._resolve(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(self.path(name))

    def _resolve(self, name: str):
        return self._hadoop.Path(self.path(name))


def _without_checksums(fs):
    """Return the raw file system if ``fs`` is a checksum wrapper.

    The local file system hides checksum files and cannot build their paths for names with a colon.
    """
    return fs.getRawFileSystem() if "getChecksumFile" in dir(fs) else fs
