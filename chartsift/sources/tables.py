"""Versioned Parquet tables managed by the jobs."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chartsift.sources.folders import SUCCESS_MARKER, SUCCESS_MARKER_OPTIONS, Folder
from chartsift.sources.frames import create_local_dataframe
from chartsift.sources.schemas import require_columns

BASE = "base"


class Table:
    """A table stored as ``<path>/<version>/<part>/<attempt>/*.parquet``.

    Plain Parquet supports neither idempotent appends nor overwriting data that is being read.
    Rows are therefore appended as named parts, and only the latest committed attempt of each part
    is read. Replacing the table creates a new version. Nothing is ever deleted: folders no longer
    listed by :meth:`paths` can be cleaned up by a retention policy.

    Only one job may write to a table at a time.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema

    def paths(self) -> dict[str, str]:
        """Return the table's current data paths, keyed by part name."""
        version = self._version()
        return {
            part: f"{version.path}/{part}/{attempt}"
            for part, attempt, _ in version.find(f"*/*/{SUCCESS_MARKER}")
        }

    def has_part(self, part: str) -> bool:
        return (self._version() / part).latest_version() is not None

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read a snapshot with the table's schema or a wider one. Later writes are not visible."""
        paths = self.paths().values()
        schema = schema or self.schema
        if not paths:
            return create_local_dataframe(self.folder.spark, [], schema)
        return self.folder.spark.read.schema(schema).parquet(*paths)

    def require(self) -> "Table":
        """Raise if the table was never created, since it would otherwise read as empty."""
        if not self.paths():
            raise FileNotFoundError(f"no table has been stored in {self.folder.path}")
        return self

    def create_if_absent(self, rows: DataFrame | None = None) -> "Table":
        """Create the table if it does not exist, either empty or seeded with ``rows``."""
        if self.paths():
            return self
        if rows is None:
            self._write_nothing(self.folder.next_version() / BASE)
        else:
            self.replace(rows)
        return self

    def append(self, rows: DataFrame, part: str | None = None) -> DataFrame:
        """Append rows, superseding any part with the same name, and return the written data."""
        return self._write(rows, self._version() / (part or f"load-{uuid.uuid4().hex}"))

    def withdraw(self, part: str) -> None:
        """Logically delete the rows of the named part, if it exists."""
        if self.has_part(part):
            self._write_nothing(self._version() / part)

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written data.

        ``rows`` may be derived from this table. Columns outside the table's schema are also written
        and returned as an audit record of the write, but :meth:`read` omits them by default.
        """
        return self._write(rows, self.folder.next_version() / BASE, partition_by)

    def _version(self) -> Folder:
        return (
            self.folder.latest_version(f"{BASE}/*/{SUCCESS_MARKER}")
            or self.folder / f"{0:08d}"
        )

    def _write_nothing(self, part: Folder) -> None:
        part.next_version().write_file(SUCCESS_MARKER, "")

    def _write(
        self, rows: DataFrame, part: Folder, partition_by: str | None = None
    ) -> DataFrame:
        require_columns(rows, self.schema)
        path = part.next_version().path
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            path, partitionBy=partition_by
        )
        return self.folder.spark.read.schema(rows.schema).parquet(path)
