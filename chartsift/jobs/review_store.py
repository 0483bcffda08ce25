"""Review and annotation tables, and the jobs that update them. Each job is safe to rerun."""

import hashlib
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chartsift.jobs.batch import get_completed_output_paths
from chartsift.jobs.timing import logged_step
from chartsift.operators import annotations, review_table
from chartsift.operators.categories import TermMap
from chartsift.operators.codes import CodeLists
from chartsift.operators.lookups import salted_join
from chartsift.operators.picking import last_per_key
from chartsift.sources import stores
from chartsift.sources.folders import Folder
from chartsift.sources.schemas import (
    INSTANCE_SAVES,
    MENTIONS,
    PATIENT_SAVES,
    TEXT,
    build_schema,
)
from chartsift.sources.tables import Table
from chartsift.sources.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

_PARTS_FILE = "parts.txt"


class ReviewTables:
    """The review table of scored instances, and the quarantine table for its invalid rows."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.mentions = stores.mention_table(folder)
        self.quarantine = Table(
            folder / "quarantine", build_schema(MENTIONS, verdict=TEXT)
        )

    def publish_job(self, job_folder: Folder, term_map: TermMap) -> DataFrame:
        """Publish the completed output of a batch or streaming job that is not yet published."""
        manifest = self._publications(job_folder).latest_version(_PARTS_FILE)
        completed = get_completed_output_paths(job_folder)
        published = set(
            manifest.read_file(_PARTS_FILE, 1 << 30).decode().split()
            if manifest
            else ()
        )
        new_paths = [path for part, path in completed.items() if part not in published]
        if nonempty_paths := [
            path
            for path in new_paths
            if Folder(job_folder.spark, path).find("*.parquet")
        ]:
            mentions = self.publish(
                job_folder.spark.read.parquet(*nonempty_paths), term_map
            )
            self.mark_published(job_folder, completed)
            return mentions
        return self.mentions.read().withColumn("is_new", lit(False))

    def mark_published(self, job_folder: Folder, parts: Iterable[str]) -> None:
        """Record these parts of a job's output as published to the review table."""
        self._publications(job_folder).next_version().write_file(
            _PARTS_FILE, "\n".join(parts)
        )

    def publish(self, scored: DataFrame, term_map: TermMap) -> DataFrame:
        """Upsert scored rows by instance; return the table with an ``is_new`` flag.

        Usually every instance is new and the rows are just appended. The table is rewritten only
        if existing rows are superseded.
        """
        existing = self.mentions.read()
        incoming = review_table.to_mentions(scored, term_map)
        if review_table.has_common_instances(existing, scored):
            merged = _union_with_new_flag(
                review_table.drop_superseded_instances(existing, scored), incoming
            )
            return self.mentions.replace(merged)
        return _union_with_new_flag(existing, self.mentions.append(incoming))

    def recategorize(self, term_map: TermMap) -> DataFrame:
        """Apply the current term map; return the table with a ``changed`` flag."""
        with logged_step(log, "recategorize") as metrics:
            mentions = self.mentions.replace(
                review_table.recategorize(self.mentions.read(), term_map)
            )
            changed = mentions.filter("changed").select("instance_id")
            metrics["changed_instances"] = changed.distinct().count()
        return mentions

    def repair(
        self, mentions: DataFrame, patients: DataFrame, codes: CodeLists
    ) -> DataFrame:
        """Overwrite the review table with the distinct valid rows; return all rows with ``verdict``.

        Invalid rows are quarantined first, so an interruption between the writes loses no data.
        """
        validated = checkpoint_dataframe(
            review_table.validate_mentions(mentions, patients, codes)
        )
        is_valid = col("verdict") == review_table.VALID
        invalid = validated.filter(~is_valid).select(self.quarantine.schema.names)
        self.quarantine.replace(self.quarantine.read().union(invalid).distinct())
        self.mentions.replace(validated.filter(is_valid).select(MENTIONS.names))
        return validated

    def with_ledger_dates(self, master_ledger: DataFrame) -> DataFrame:
        """Return the union of both tables, with each row's ``verdict`` and its note's ledger date."""
        valid = self.mentions.read().withColumn("verdict", lit(review_table.VALID))
        all_mentions = review_table.with_note_id(valid.union(self.quarantine.read()))
        dates = master_ledger.select("note_id", col("etl_date").alias("ledger_date"))
        return salted_join(all_mentions, dates, "note_id", "left").drop("note_id")

    def _publications(self, job_folder: Folder) -> Folder:
        return (
            self.folder
            / "published"
            / hashlib.sha256(job_folder.uri.encode()).hexdigest()
        )


class AnnotationTables:
    """A review folder's instance and patient annotations, and its rejected save requests."""

    def __init__(self, folder: Folder):
        self.instances = stores.instance_annotation_table(folder)
        self.patients = stores.patient_annotation_table(folder)
        self.refused_instances = Table(
            folder / "annotations/refused_instance_saves",
            build_schema(INSTANCE_SAVES, outcome=TEXT),
        )
        self.refused_patients = Table(
            folder / "annotations/refused_patient_saves",
            build_schema(PATIENT_SAVES, outcome=TEXT),
        )

    def create_if_absent(self) -> None:
        self.instances.create_if_absent()
        self.patients.create_if_absent()

    def insert_instances(self, saves: DataFrame, codes: CodeLists) -> DataFrame:
        """Insert each instance's first valid request; return every request with its ``outcome``."""
        existing = self.instances.create_if_absent().read()
        outcomes = checkpoint_dataframe(
            annotations.resolve_insert_outcomes(saves, existing, codes)
        )
        is_stored = col("outcome") == annotations.STORED
        _append_new_requests(self.instances, outcomes.filter(is_stored).drop("outcome"))
        _append_new_requests(self.refused_instances, outcomes.filter(~is_stored))
        return outcomes

    def upsert_instances(self, saves: DataFrame, codes: CodeLists) -> DataFrame:
        """Upsert save requests, keeping the latest valid one per instance; return the table."""
        invalid = annotations.find_invalid_saves(
            saves, annotations.instance_validation_error(codes)
        )
        _append_new_requests(self.refused_instances, invalid)
        existing = self.instances.create_if_absent().read()
        requests = existing.unionByName(
            annotations.filter_valid_instance_saves(saves, codes)
        )
        latest = last_per_key(requests, "instance_id", annotations.SAVE_ORDER)
        return self.instances.replace(latest)

    def append_patients(self, saves: DataFrame, codes: CodeLists) -> DataFrame:
        """Append the valid patient assessments that are not yet stored; return the table."""
        valid = annotations.filter_valid_patient_saves(saves, codes).distinct()
        _append_new_requests(self.patients.create_if_absent(), valid)
        invalid = annotations.find_invalid_saves(
            saves, annotations.patient_validation_error(codes)
        )
        _append_new_requests(self.refused_patients, invalid)
        return self.patients.read()


def _union_with_new_flag(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )


def _append_new_requests(table: Table, requests: DataFrame) -> None:
    table.append(requests.join(table.read().select("save_id"), "save_id", "left_anti"))
