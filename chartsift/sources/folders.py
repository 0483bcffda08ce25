"""Small-file I/O and versioned folders on any Hadoop-compatible file system.

Output is never overwritten. Each write creates a new version folder and readers use the latest
complete version, so a job that fails midway leaves the last successful output intact.
"""

import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Folder:
    """A reference to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        fs, path = self._locate(".")
        return fs.makeQualified(path).toString()

    def find(self, pattern: str) -> list[list[str]]:
        """Return the sorted relative paths that match a glob, each split into its components."""
        fs, glob = self._locate(pattern)
        depth = pattern.count("/") + 1
        statuses = fs.globStatus(glob) or ()
        return sorted(
            status.getPath().toString().split("/")[-depth:] for status in statuses
        )

    def next_version(self) -> "Folder":
        """Return the version folder that follows all existing ones, complete or not."""
        versions = [int(name) for (name,) in self.find("*") if name.isdecimal()]
        return self / f"{max(versions, default=0) + 1:08d}"

    def latest_version(self, marker: str = SUCCESS_MARKER) -> "Folder | None":
        """Return the latest version folder that contains ``marker``, or ``None``."""
        committed = [
            parts[0] for parts in self.find(f"*/{marker}") if parts[0].isdecimal()
        ]
        return self / committed[-1] if committed else None

    def write_file(self, name: str, content: str | bytes) -> str:
        """Atomically create a small file and return its path."""
        fs, target_path = self._locate(name)
        _, temp_path = self._locate(f"_draft-{uuid.uuid4().hex}")
        if fs.exists(target_path):
            raise FileExistsError(f"{self.path}/{name}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if not fs.rename(temp_path, target_path):
            raise OSError(f"could not write {self.path}/{name}")
        return f"{self.path}/{name}"

    def read_file(self, name: str, max_bytes: int = 1 << 20) -> bytes:
        """Return a file's contents, raising ``ValueError`` if it exceeds ``max_bytes``."""
        fs, file_path = self._locate(name)
        if not fs.exists(file_path):
            raise FileNotFoundError(f"{self.path}/{name}")
        if fs.getFileStatus(file_path).getLen() > max_bytes:
            raise ValueError(f"{self.path}/{name} is larger than {max_bytes} bytes")
        stream = fs.open(file_path)
        try:
            return b"".join(iter(lambda: bytes(stream.readNBytes(1 << 24)), b""))
        finally:
            stream.close()

    def _locate(self, name: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
