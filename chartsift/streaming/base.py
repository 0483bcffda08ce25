"""Shared streaming components: the file source, checkpointing and idempotent sinks."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chartsift.sources.folders import Folder
from chartsift.sources.frames import create_local_dataframe
from chartsift.sources.schemas import enforce_schema

MAX_MICRO_BATCH_BYTES = 256 << 30
# Late rows are never dropped, so state is retained for every key. RocksDB keeps it off-heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MANIFEST_FILE = "_buckets.json"


class FileStream(ABC):
    """Base class for jobs that stream files from an input directory, with state in ``folder``."""

    schema: StructType

    def __init__(self, folder: Folder):
        self.folder = folder

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        max_bytes: int = MAX_MICRO_BATCH_BYTES,
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or, if unset, until caught up."""
        reader = self.folder.spark.readStream.schema(self.schema)
        file_reader = reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(file_reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda df, batch_id: self.store(df, f"arrival-{batch_id:08d}")
            )
            .trigger(**trigger)
        )
        with _temporary_conf_defaults(self.folder.spark, STATE_STORE_CONFIG):
            return writer.start(checkpointLocation=(self.folder / "progress").path)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one prepared micro-batch. The same batch is replayed after a failure."""


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it, however late.

    This is ``dropDuplicates`` expressed as an aggregation, because only an aggregation combines
    duplicates before the shuffle. Keep rows narrow: each one stays in the state store.
    """
    return (
        stream_df.withColumn("arrived_at", current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("arrived_at") == F.max("arrived_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class IncrementalSummary:
    """A summary table with one row per ``key``, into which micro-batches are upserted.

    ``merge`` must aggregate to one row per key and accept its own output as input. The table is
    bucketed by a hash of the key. Each micro-batch rewrites only the affected buckets, then writes
    a manifest of all bucket locations. ``n_buckets`` is fixed by the first micro-batch.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        n_buckets: int | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.key = key
        self.merge = merge
        self._n_buckets = n_buckets or int(
            folder.spark.conf.get("spark.sql.shuffle.partitions")
        )

    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        manifest = self._manifest()
        bucket_col = pmod(xxhash64(*self.key), lit(manifest["n_buckets"])).cast(
            "string"
        )
        updates_df = enforce_schema(self.merge(batch_df), self.schema).persist()
        try:
            # Evaluate replayed batches too, otherwise the streaming state does not advance.
            changed_buckets = {
                k for (k,) in updates_df.select(bucket_col).distinct().collect()
            }
            if manifest["arrival"] == batch_name:
                return
            existing_df = self._read(
                [path for k, path in self.paths().items() if k in changed_buckets]
            )
            merged_df = enforce_schema(
                self.merge(updates_df.union(existing_df)), self.schema
            )
            version = self.folder.next_version()
            bucketed_df = merged_df.withColumn("bucket", bucket_col).repartition(
                "bucket"
            )
            bucketed_df.write.parquet(version.path, partitionBy="bucket")
        finally:
            updates_df.unpersist()
        manifest["buckets"] |= dict.fromkeys(changed_buckets, version.name)
        version.write_file(
            _MANIFEST_FILE, json.dumps(manifest | {"arrival": batch_name})
        )

    def paths(self) -> dict[str, str]:
        """Return the table's current Parquet paths, keyed by bucket."""
        buckets = self._manifest()["buckets"].items()
        return {k: f"{self.folder.path}/{version}/bucket={k}" for k, version in buckets}

    def read(self) -> DataFrame:
        return self._read(list(self.paths().values()))

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _manifest(self) -> dict:
        if version := self.folder.latest_version(_MANIFEST_FILE):
            return json.loads(version.read_file(_MANIFEST_FILE, 1 << 30))
        return {"arrival": None, "n_buckets": self._n_buckets, "buckets": {}}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already configured on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
