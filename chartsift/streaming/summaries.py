"""Incrementally updated summaries that handle late and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from chartsift.functions.measures import nan_to_null, utc_day
from chartsift.operators.annotations import (
    SAVE_ORDER,
    instance_validation_error,
    filter_valid_instance_saves,
)
from chartsift.operators.codes import CodeLists
from chartsift.operators.keywords import Phrase, flag_hits
from chartsift.operators.picking import last_per_key
from chartsift.operators.review_sheets import EVIDENCE_GROUP_KEY
from chartsift.sources.folders import Folder
from chartsift.sources.schemas import (
    DATE,
    DOUBLE,
    INSTANCE_SAVES,
    INSTANT,
    LONG,
    MENTIONS,
    NOTES,
    TEXT,
    build_schema,
)
from chartsift.sources.tables import Table
from chartsift.streaming.base import FileStream, IncrementalSummary, deduplicate_stream

PATIENT_COUNTS = build_schema(
    patient_id=TEXT,
    category1=TEXT,
    prediction=TEXT,
    ct=LONG,
    n_instances=LONG,
    best_probability=DOUBLE,
)
LATEST_ANNOTATIONS = build_schema(INSTANCE_SAVES, n_saves=LONG, first_saved_at=INSTANT)
DAILY_COUNTS = build_schema(
    load_day=DATE, n_notes=LONG, n_null_text=LONG, n_hits=LONG, n_hit_patients=LONG
)


class PatientCountStream(FileStream):
    """Tracks row count, distinct instances and max score per patient, category and prediction."""

    schema = MENTIONS

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.summary = IncrementalSummary(
            folder / "counts", PATIENT_COUNTS, EVIDENCE_GROUP_KEY, self._merge
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Every row increments ct, but only an instance's first row increments n_instances.
        score = nan_to_null("probability").alias("best_probability")
        row_counts_df = stream_df.select(*EVIDENCE_GROUP_KEY, lit(1).alias("ct"), score)
        deduped_df = deduplicate_stream(
            stream_df.select(*EVIDENCE_GROUP_KEY, "instance_id")
        )
        instance_counts_df = deduped_df.select(
            *EVIDENCE_GROUP_KEY, lit(1).alias("n_instances")
        )
        return row_counts_df.unionByName(instance_counts_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.summary.update(batch_df, batch_name)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*EVIDENCE_GROUP_KEY).agg(
            F.sum("ct").alias("ct"),
            F.sum("n_instances").alias("n_instances"),
            F.max("best_probability").alias("best_probability"),
        )


class AnnotationStream(FileStream):
    """Tracks each instance's latest valid save request, save count and first save time."""

    schema = INSTANCE_SAVES

    def __init__(self, folder: Folder, codes: CodeLists):
        super().__init__(folder)
        self.codes = codes
        self.summary = IncrementalSummary(
            folder / "latest", LATEST_ANNOTATIONS, ["instance_id"], self._merge
        )
        self._refused = Table(
            folder / "refused", build_schema(INSTANCE_SAVES, outcome=TEXT)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests_df = stream_df.withColumns(
            {
                "outcome": instance_validation_error(self.codes),
                "first_saved_at": col("saved_at"),
            }
        )
        valid_df = filter_valid_instance_saves(stream_df, self.codes).select(
            "instance_id", "save_id"
        )
        # These rows only increment n_saves. Their saved_at is null, so they never rank as latest.
        save_counts_df = deduplicate_stream(valid_df).withColumn("n_saves", lit(1))
        return requests_df.unionByName(save_counts_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        batch_df.persist()
        try:
            invalid_df = batch_df.filter("outcome IS NOT NULL").select(
                self._refused.schema.names
            )
            self._refused.append(invalid_df.distinct(), batch_name)
            self.summary.update(
                batch_df.filter("outcome IS NULL").drop("outcome"), batch_name
            )
        finally:
            batch_df.unpersist()

    def refused(self) -> DataFrame:
        """Return the distinct requests rejected so far, with the reason in ``outcome``."""
        return self._refused.read().distinct()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        agg_exprs = {
            "n_saves": F.sum("n_saves"),
            "first_saved_at": F.min("first_saved_at"),
        }
        return last_per_key(df, "instance_id", SAVE_ORDER, **agg_exprs)


class DailyHitStream(FileStream):
    """Counts notes, null texts, keyword hits and distinct patients with a hit per UTC load day."""

    schema = NOTES

    def __init__(self, folder: Folder, phrases: Sequence[Phrase]):
        super().__init__(folder)
        self.phrases = phrases
        self.summary = IncrementalSummary(
            folder / "counts", DAILY_COUNTS, ["load_day"], self._merge
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Expand each note into a note row and a patient-day row, with patient_id set only for hits.
        # A single state store then deduplicates both row types without storing any note text.
        stack_expr = """stack(2,
            note_id, isnull(note_text), is_hit, NULL,
            NULL, false, false, if(is_hit, patient_id, NULL)
        ) AS (note_id, has_no_text, is_hit, patient_id)"""
        flagged_df = flag_hits(stream_df.filter(isnotnull("etl_date")), self.phrases)
        dated_df = flagged_df.withColumn("load_day", utc_day("etl_date"))
        return deduplicate_stream(dated_df.selectExpr("load_day", stack_expr)).select(
            "load_day",
            isnotnull("note_id").cast("int").alias("n_notes"),
            col("has_no_text").cast("int").alias("n_null_text"),
            col("is_hit").cast("int").alias("n_hits"),
            isnotnull("patient_id").cast("int").alias("n_hit_patients"),
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.summary.update(batch_df, batch_name)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.sum(name).alias(name) for name in DAILY_COUNTS.names if name != "load_day"
        )
        return df.groupBy("load_day").agg(*agg_exprs)
