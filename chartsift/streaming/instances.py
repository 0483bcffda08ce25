"""Streaming version of the batch job, which processes notes as they arrive."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chartsift.jobs.batch import get_output_table
from chartsift.jobs.timing import logged_step
from chartsift.models.scoring import Scorer
from chartsift.operators.extraction import (
    Lexicon,
    extract_instances,
    extract_review_snippets,
)
from chartsift.operators.keywords import Phrase, filter_keyword_hits
from chartsift.operators.ledger import unprocessed
from chartsift.sources.folders import Folder
from chartsift.sources.schemas import INSTANCES, NOTE_LEDGER, NOTES, SCORED_SNIPPETS
from chartsift.sources.stores import ledger_table
from chartsift.streaming.base import FileStream

log = logging.getLogger(__name__)

# Every micro-batch lists the ledger's parts and adds one, so they are compacted periodically.
MAX_LEDGER_PARTS = 256


class InstanceStream(FileStream):
    """Annotates each keyword hit when it first arrives, and records it in the ledger.

    Notes are deduplicated against the ledger without a watermark, so late notes are never dropped.
    """

    schema = NOTES

    def __init__(
        self,
        folder: Folder,
        phrases: Sequence[Phrase],
        annotate: Callable[[DataFrame], DataFrame],
        output_schema: StructType,
    ):
        super().__init__(folder)
        self.phrases = phrases
        self.annotate = annotate
        self.output = get_output_table(folder, output_schema)
        self.ledger = ledger_table(folder)

    @classmethod
    def extracting(cls, folder: Folder, lexicon: Lexicon) -> "InstanceStream":
        """Create a stream with the same output as the batch job run without a classifier."""
        return cls(
            folder,
            lexicon.phrases,
            partial(extract_instances, lexicon=lexicon),
            INSTANCES,
        )

    @classmethod
    def scoring(
        cls, folder: Folder, lexicon: Lexicon, scorer: Scorer
    ) -> "InstanceStream":
        """Create a stream that outputs each instance with its patient and score, for review."""

        def extract_and_score(notes_df: DataFrame) -> DataFrame:
            return scorer.score(extract_review_snippets(notes_df, lexicon), "snippet")

        return cls(folder, lexicon.phrases, extract_and_score, SCORED_SNIPPETS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_keyword_hits(stream_df, self.phrases)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        ledger_parts = self.ledger.paths()
        if batch_name in ledger_parts:
            return
        if len(ledger_parts) >= MAX_LEDGER_PARTS:
            self.ledger.replace(self.ledger.read())
        # Cache before the shuffle so that Spark can still coalesce a small batch's partitions.
        hits_df = batch_df.persist().dropDuplicates(["note_id"])
        try:
            with logged_step(log, batch_name):
                ledger_df = self._recorded_among(batch_df.select("note_id"))
                self.output.append(
                    self.annotate(unprocessed(hits_df, ledger_df)), batch_name
                )
                self.ledger.append(
                    unprocessed(hits_df.select(NOTE_LEDGER.names), ledger_df),
                    batch_name,
                )
        finally:
            batch_df.unpersist()

    def _recorded_among(self, note_ids_df: DataFrame) -> DataFrame:
        """Return the ledger rows for these notes, so a batch need not shuffle the whole ledger.

        The ID range filter lets the scan skip old files, and Spark broadcasts small sets of IDs.
        """
        id_range = note_ids_df.agg(F.min("note_id"), F.max("note_id")).first()
        in_range_df = self.ledger.read().filter(col("note_id").between(*id_range))
        return in_range_df.join(note_ids_df.distinct(), "note_id", "left_semi")
