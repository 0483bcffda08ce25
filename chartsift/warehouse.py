"""Access to the input tables, each stored as a ``<name>.parquet`` file or folder."""

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chartsift.operators.categories import TermMap
from chartsift.operators.codes import CodeLists
from chartsift.operators.cohorts import CohortDefinition
from chartsift.operators.extraction import Lexicon
from chartsift.operators.keywords import Phrase, parse_phrases
from chartsift.operators.rules import RuleSet, validate_rules
from chartsift.sources import stores
from chartsift.sources.folders import Folder
from chartsift.sources.frames import collect_bounded
from chartsift.sources.schemas import INT, TEXT, WAREHOUSE_TABLES, build_schema

TERMS = "terms"
DRAFT_TERMS = "terms_draft"
EXCLUSIONS = "exclusions"


class Warehouse:
    """Reads tables with their declared schemas and loads reference data as Python objects."""

    def __init__(self, spark: SparkSession, source: stores.Source):
        self.spark = spark
        source = source if isinstance(source, stores.Stores) else stores.Stores(source)
        self.path, self._stored = source.input_dir, {}
        if source.job_dir:
            job_folder = Folder(spark, source.job_dir)
            self._stored["note_ledger"] = stores.ledger_table(job_folder).require()
        if source.review_dir:
            review_folder = Folder(spark, source.review_dir)
            self._stored["mentions"] = stores.mention_table(review_folder).require()
            self._stored["instance_saves"] = stores.instance_annotation_table(
                review_folder
            )
            self._stored["patient_saves"] = stores.patient_annotation_table(
                review_folder
            )

    def __getitem__(self, table_name: str) -> DataFrame:
        if table_name in self._stored:
            return self._stored[table_name].read()
        return self._read(table_name, WAREHOUSE_TABLES[table_name])

    def origins(self, cohort: CohortDefinition) -> DataFrame:
        """``structured_origins`` with the counts that a cohort definition names."""
        columns = dict.fromkeys(
            [*cohort.form_columns.values(), *cohort.other_answers.values()], INT
        )
        return self._read(
            "structured_origins", build_schema(patient_id=TEXT, **columns)
        )

    def rule_lines(self, rule_file: str) -> DataFrame:
        return self["rule_lines"].filter(col("rule_file") == rule_file)

    def rules(self, rule_file: str) -> RuleSet:
        lines = (line for line in self._checked_rules if line.rule_file == rule_file)
        return RuleSet.from_checked(lines, rule_file)

    def phrases(self) -> list[Phrase]:
        return parse_phrases(self["keyword_lines"])

    def term_map(self) -> TermMap:
        return TermMap(self["term_categories"])

    def lexicon(self) -> Lexicon:
        return Lexicon(
            self.phrases(), self.rules(TERMS), self.rules(EXCLUSIONS), self.term_map()
        )

    def codes(self) -> CodeLists:
        return CodeLists.from_table(self["label_codes"])

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{table_name}.parquet"
        )

    @cached_property
    def _checked_rules(self) -> list[Row]:
        return collect_bounded(validate_rules(self["rule_lines"]), "rules")
