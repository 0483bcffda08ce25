"""Entry point and resource handling for the batch annotation job."""

from pyspark.sql import DataFrame, SparkSession

from chartsift.functions.sentences import PLAIN, SentenceSplitter
from chartsift.jobs.batch import BatchJob, BatchOptions
from chartsift.models.classifier import Classifier
from chartsift.models.scoring import Scorer
from chartsift.models.supplied import OnnxModel, is_onnx_model
from chartsift.operators.extraction import Lexicon, extract_instances
from chartsift.operators.keywords import parse_phrases
from chartsift.operators.rules import RuleSet
from chartsift.sources.folders import Folder
from chartsift.sources.lexicon_files import (
    EXCLUSION_FILE,
    KEYWORD_FILE,
    TERM_FILE,
    read_lines,
    write_keyword_file,
    write_rule_file,
)
from chartsift.sources.schemas import INSTANCES, SCORED_INSTANCES
from chartsift.warehouse import EXCLUSIONS, TERMS, Warehouse


def export_resources(warehouse: Warehouse, resource_dir: str) -> str:
    """Export the warehouse's keyword, term and exclusion lines to the job's three text files."""
    folder = Folder(warehouse.spark, resource_dir)
    write_keyword_file(warehouse["keyword_lines"], folder)
    write_rule_file(warehouse.rule_lines(TERMS), folder, TERM_FILE)
    write_rule_file(warehouse.rule_lines(EXCLUSIONS), folder, EXCLUSION_FILE)
    return resource_dir


def read_lexicon(
    warehouse: Warehouse, resource_dir: str, splitter: SentenceSplitter = PLAIN
) -> Lexicon:
    """Build a lexicon from the keyword and rule files and the warehouse's term map."""
    phrases = parse_phrases(
        read_lines(warehouse.spark, f"{resource_dir}/{KEYWORD_FILE}")
    )
    terms, exclusions = read_rules(warehouse.spark, resource_dir)
    return Lexicon(phrases, terms, exclusions, warehouse.term_map(), splitter)


def read_rules(spark: SparkSession, resource_dir: str) -> tuple[RuleSet, RuleSet]:
    """Read the term rules and exclusion rules from their text files."""
    return tuple(
        RuleSet.from_lines(read_lines(spark, f"{resource_dir}/{name}"), name)
        for name in (TERM_FILE, EXCLUSION_FILE)
    )


def load_scorer(warehouse: Warehouse, model_dir: str) -> Scorer:
    """Load an ONNX export or a classifier saved by this package from ``model_dir``."""
    if is_onnx_model(warehouse.spark, model_dir):
        return OnnxModel(
            warehouse.spark, model_dir, warehouse.codes().model_class_names()
        )
    return Classifier.load(warehouse.spark, model_dir)


def build_instance_job(
    folder: Folder,
    lexicon: Lexicon,
    scorer: Scorer | None = None,
    options: BatchOptions = BatchOptions(),
) -> BatchJob:
    """Build a batch job that extracts instances and scores them if a scorer is given.

    Output rows include ``patient_id`` because the source note may be archived before review.
    """

    def annotate(notes: DataFrame) -> DataFrame:
        instances = extract_instances(notes, lexicon, "patient_id")
        return scorer.score(instances, "marker_context") if scorer else instances

    return BatchJob(
        folder, annotate, SCORED_INSTANCES if scorer else INSTANCES, options
    )


def annotate_notes(
    spark: SparkSession,
    input_dir: str,
    resource_dir: str,
    model_dir: str | None,
    output_dir: str,
    options: BatchOptions = BatchOptions(),
    splitter: SentenceSplitter = PLAIN,
) -> BatchJob:
    """Extract instances from keyword hits not in the ledger, and score them if a model is given.

    The first run in ``output_dir`` initialises the ledger from the input's ``note_ledger``.
    The returned job exposes the stored tables and audits of its latest run.
    """
    warehouse = Warehouse(spark, input_dir)
    lexicon = read_lexicon(warehouse, resource_dir, splitter)
    scorer = load_scorer(warehouse, model_dir) if model_dir else None
    job = build_instance_job(Folder(spark, output_dir), lexicon, scorer, options)
    job.ledger.create_if_absent(warehouse["note_ledger"])
    job.run(warehouse["notes"], lexicon.phrases)
    return job
