"""End-to-end extraction of term instances with marked context, exclusion flags and categories."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull

from chartsift.functions.sentences import PLAIN, SentenceSplitter
from chartsift.operators.categories import TermMap
from chartsift.operators.contexts import find_instances_with_context, marker_context
from chartsift.operators.exclusions import flag_by_context, is_flagged
from chartsift.operators.keywords import Phrase
from chartsift.operators.ledger import BATCH_SIZE, make_worklist
from chartsift.operators.matching import select_note_texts
from chartsift.operators.rules import RuleSet
from chartsift.sources.schemas import INSTANCES


@dataclass(frozen=True)
class Lexicon:
    """Manually curated configuration that controls what is extracted from a note."""

    phrases: Sequence[Phrase]
    terms: RuleSet
    exclusions: RuleSet
    term_map: TermMap
    splitter: SentenceSplitter = PLAIN


def extract_instances(notes: DataFrame, lexicon: Lexicon, *carried: str) -> DataFrame:
    """Return one row per instance and term-map entry, passing through ``carried`` note columns."""
    instances = find_instances_with_context(
        select_note_texts(notes, *carried), lexicon.terms, lexicon.splitter
    )
    flagged = flag_by_context(instances, lexicon.exclusions)
    marked = flagged.withColumn("marker_context", marker_context())
    return lexicon.term_map.categorize(marked).select(*INSTANCES.names, *carried)


def extract_review_snippets(notes: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per instance, with its patient ID and the snippet shown to reviewers."""
    texts = select_note_texts(notes, "patient_id")
    return find_instances_with_context(texts, lexicon.terms, lexicon.splitter).select(
        "instance_id", "patient_id", "norm_term", marker_context().alias("snippet")
    )


def compute_batch_metrics(
    notes: DataFrame, lexicon: Lexicon, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute extraction metrics for each batch of notes.

    Notes are aggregated to counts before row numbers are assigned, to avoid sorting their text.
    """
    instances = find_instances_with_context(
        select_note_texts(notes), lexicon.terms, lexicon.splitter, keep_unmatched=True
    )
    is_instance = isnotnull("instance_id")
    note_metrics = (
        lexicon.term_map.categorize(flag_by_context(instances, lexicon.exclusions))
        .groupBy("note_id", "instance_id")
        .agg(
            count("instance_id").alias("n_rows"),
            count("category1").alias("n_categories"),
            bool_or(is_flagged()).alias("is_flagged"),
        )
        .groupBy("note_id")
        .agg(
            count_if(is_instance).alias("n_instances"),
            count_if(is_instance & col("is_flagged")).alias("n_flagged"),
            count_if(is_instance & (col("n_categories") == 0)).alias("n_uncategorized"),
            F.sum("n_rows").alias("n_output_rows"),
        )
    )
    totals = (
        F.sum(name).alias(name) for name in note_metrics.columns if name != "note_id"
    )
    return (
        make_worklist(note_metrics, batch_size)
        .rows.groupBy("batch_no")
        .agg(
            F.min("rn").alias("first_rn"),
            F.max("rn").alias("last_rn"),
            count("*").alias("n_notes"),
            count_if(col("n_instances") > 0).alias("n_matched_notes"),
            *totals,
        )
    )
