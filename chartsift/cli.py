"""Find, score and review mentions of patients' origin in clinical notes."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import SparkSession

from chartsift.functions.sentences import SentenceSplitter
from chartsift.jobs.annotate import (
    annotate_notes,
    export_resources,
    load_scorer,
    read_lexicon,
    read_rules,
)
from chartsift.jobs.batch import BatchOptions
from chartsift.jobs.database_runs import DatabaseJob, DatabaseTables
from chartsift.jobs.review_files import load_workbook, publish_annotations_to_catalog
from chartsift.jobs.review_loop import deliver_cohort, maintain_stores
from chartsift.jobs.review_store import AnnotationTables, ReviewTables
from chartsift.jobs.training import Trainer, evaluate
from chartsift.models.classifier import Classifier
from chartsift.models.training import FINAL_CONFIG, INITIAL_CONFIG
from chartsift.operators.cohorts import CohortDefinition
from chartsift.operators.facets import FACETS, FacetFilter
from chartsift.operators.ledger import BATCH_SIZE
from chartsift.operators.review_sheets import EvidenceSelection
from chartsift.plans import (
    annotations,
    batch,
    cohort,
    lexicon,
    quality,
    review,
    text,
    training,
)
from chartsift.plans.origins import ISLAND_COHORT
from chartsift.sources.database import Database
from chartsift.sources.folders import Folder
from chartsift.sources.stores import Stores
from chartsift.streaming.instances import InstanceStream
from chartsift.warehouse import Warehouse

QUERIES = {
    name: function
    for module in (batch, text, lexicon, training, quality, review, annotations, cohort)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

_SCHEDULES = {"initial": INITIAL_CONFIG, "final": FINAL_CONFIG}
_LOCATIONS = {
    "input": "folder of the input tables",
    "resources": "folder of the keyword and rule files",
    "model": "folder of the saved classifier or ONNX export",
    "job": "folder in which the job keeps its output, ledger and progress",
    "review": "folder of the review tables",
    "workbook": "folder with one CSV sheet per table",
    "inbox": "folder in which Parquet files of notes arrive",
    "connection": "local JSON file of JDBC options, such as url, user and password",
    "output": "new folder for the result",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the session configured by ``spark-submit`` and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartsift").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"chartsift {options.command}").getOrCreate()
    return options.run(spark, options) or 0


def _run_export_resources(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the keyword and rule tables as text files for the batch job."""
    export_resources(Warehouse(spark, options.input), options.resources)


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and save the classifier, then evaluate it on the holdout set."""
    trainer = _build_trainer(spark, options)
    trainer.train(_SCHEDULES[options.schedule], options.model)
    evaluate(
        Classifier.load(spark, options.model), trainer.holdout(), "holdout examples"
    )


def _run_annotate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Process new keyword hits or resume an interrupted run. Exit with 1 if a batch was skipped."""
    job = annotate_notes(
        spark,
        options.input,
        options.resources,
        options.model,
        options.job,
        BatchOptions(batch_size=options.batch_size, group_size=options.group_size),
        SentenceSplitter(knows_abbreviations=options.abbreviations),
    )
    return 1 if job.latest_run().count_skipped() else 0


def _run_annotate_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process new keyword hits from a database and write the output and ledger back to it."""
    scorer = (
        load_scorer(Warehouse(spark, options.input), options.model)
        if options.model
        else None
    )
    database = Database(spark, _read_json(options.connection))
    DatabaseJob(
        database, *read_rules(spark, options.resources), scorer, options.tables
    ).run()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract instances from a stream of notes, and score them for review if a model is given."""
    warehouse = Warehouse(spark, options.input)
    folder = Folder(spark, options.job)
    rules = read_lexicon(warehouse, options.resources)
    if options.model:
        stream = InstanceStream.scoring(
            folder, rules, load_scorer(warehouse, options.model)
        )
    else:
        stream = InstanceStream.extracting(folder, rules)
    stream.ledger.create_if_absent(warehouse["note_ledger"])
    stream.start(options.inbox, options.every).awaitTermination()


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally merge scored batch or streaming output into the review table."""
    warehouse = Warehouse(spark, options.input)
    tables = ReviewTables(Folder(spark, options.review))
    tables.mentions.create_if_absent(warehouse["mentions"])
    tables.publish_job(Folder(spark, options.job), warehouse.term_map())


def _run_deliver_cohort(spark: SparkSession, options: argparse.Namespace) -> None:
    """Annotate, publish, save the annotations, and overwrite the review folder's cohort table."""
    rules = read_lexicon(Warehouse(spark, options.input), options.resources)
    deliver_cohort(
        spark,
        _build_stores(options),
        rules,
        options.model,
        options.cohort or ISLAND_COHORT,
    )


def _run_maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rescore reloaded notes, consolidate the ledger, recategorise and repair the review table."""
    rules = read_lexicon(Warehouse(spark, options.input), options.resources)
    maintain_stores(spark, _build_stores(options), rules, options.model)


def _run_save_annotations(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate save requests and store their instance annotations and patient judgements."""
    warehouse = Warehouse(spark, options.input)
    tables = AnnotationTables(Folder(spark, options.review))
    save_instances = (
        tables.upsert_instances if options.corrections else tables.insert_instances
    )
    save_instances(warehouse["instance_saves"], warehouse.codes())
    tables.append_patients(warehouse["patient_saves"], warehouse.codes())
    if options.catalog:
        publish_annotations_to_catalog(Folder(spark, options.review))


def _run_load_workbook(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load each sheet of a workbook into its own catalog table."""
    load_workbook(Folder(spark, options.workbook), Folder(spark, options.review))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query and write its result as Parquet."""
    query, kwargs = QUERIES[options.name], {}
    filters = FacetFilter(
        **{field.name: getattr(options, field.name) for field in fields(FacetFilter)}
    )
    selection = EvidenceSelection(
        *(getattr(options, f"pick_{field.name}") for field in fields(EvidenceSelection))
    )
    if filters != FacetFilter() or options.unfiltered:
        kwargs["filters"] = filters
    if selection != EvidenceSelection():
        kwargs["selection"] = selection
    kwargs |= {
        name: value
        for name in ("cohort", "categories")
        if (value := vars(options)[name])
    }
    if unsupported := sorted(
        kwargs.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(f"{options.name} takes no {' and no '.join(unsupported)}")
    query(spark, _build_stores(options), **kwargs).write.parquet(options.output)


def _build_stores(options: argparse.Namespace) -> Stores:
    return Stores(options.input, options.review, options.job)


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_trainer(spark: SparkSession, options: argparse.Namespace) -> Trainer:
    warehouse = Warehouse(spark, options.input)
    if options.examples:
        return Trainer.from_csv(spark, options.examples, warehouse.codes())
    return Trainer(warehouse["adjudications"], warehouse.codes())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartsift", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATIONS[location]
            )
        return subparser

    add_command("export-resources", _run_export_resources, "input", "resources")

    train = add_command("train", _run_train, "input", "model")
    train.add_argument(
        "--examples", help="CSV file to use instead of the adjudications"
    )
    train.add_argument("--schedule", choices=_SCHEDULES, default="final")

    annotate = add_command("annotate", _run_annotate, "input", "resources", "job")
    annotate.add_argument("--model", help=_LOCATIONS["model"])
    annotate.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="notes per batch"
    )
    annotate.add_argument("--group-size", type=int, help="batches per Spark job")
    annotate.add_argument(
        "--abbreviations", action="store_true", help="do not split at 'Dr.' etc."
    )

    stream = add_command("stream", _run_stream, "input", "resources", "inbox", "job")
    stream.add_argument("--model", help=_LOCATIONS["model"])
    stream.add_argument(
        "--every", help="interval such as '5 minutes'; by default run until done"
    )

    annotate_db = add_command(
        "annotate-database", _run_annotate_database, "input", "resources", "connection"
    )
    annotate_db.add_argument("--model", help=_LOCATIONS["model"])
    annotate_db.add_argument(
        "--tables",
        type=lambda path: DatabaseTables(**_read_json(path)),
        default=DatabaseTables(),
        help="local JSON file with other names for the database's tables",
    )

    add_command("publish", _run_publish, "input", "job", "review")
    pipeline_locations = "input", "resources", "model", "job", "review"
    add_command("maintain", _run_maintain, *pipeline_locations)
    deliver = add_command("deliver-cohort", _run_deliver_cohort, *pipeline_locations)

    add_command("load-workbook", _run_load_workbook, "workbook", "review")
    save = add_command("save-annotations", _run_save_annotations, "input", "review")
    save.add_argument(
        "--corrections", action="store_true", help="let later saves replace earlier"
    )
    save.add_argument(
        "--catalog", action="store_true", help="also copy both tables to the catalog"
    )

    query = add_command("query", _run_query, "input", "output")
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument(
        "--review", help="read mentions and annotations from this review folder"
    )
    query.add_argument("--job", help="read the ledger from this job folder")
    query.add_argument(
        "--categories", nargs="+", help="the categories that get a column each"
    )
    for facet in FACETS:
        query.add_argument(
            _to_cli_flag(facet),
            nargs="+",
            default=(),
            help="filter: the values to keep",
        )
    query.add_argument(
        "--probability", nargs=2, type=float, help="filter: the least and the most"
    )
    query.add_argument(
        "--unfiltered", action="store_true", help="drop the query's usual filters"
    )
    for field in fields(EvidenceSelection):
        arg_type = int if field.name == "page_no" else str
        query.add_argument(
            _to_cli_flag(f"pick_{field.name}"),
            type=arg_type,
            help="look up only this one",
        )
    for command in (deliver, query):
        command.add_argument(
            "--cohort",
            type=lambda path: CohortDefinition(**_read_json(path)),
            help="local JSON file with categories, form_columns and other_answers",
        )
    return parser


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
