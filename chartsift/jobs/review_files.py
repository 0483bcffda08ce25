"""CSV imports and exports for review."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, lit, when
from pyspark.sql.types import StructType

from chartsift.jobs.review_store import AnnotationTables
from chartsift.jobs.timing import logged_step
from chartsift.operators.annotations import join_annotations_to_assessments
from chartsift.operators.codes import CodeLists
from chartsift.operators.review_sheets import get_review_status
from chartsift.sources.csv_files import read_csv, read_csv_if_present, write_csv
from chartsift.sources.folders import Folder
from chartsift.sources.frames import create_local_dataframe
from chartsift.sources.schemas import (
    INSTANCE_SAVES,
    INT,
    LONG,
    PATIENT_SAVES,
    TEXT,
    WAREHOUSE_TABLES,
    enforce_schema,
    build_schema,
    require_columns,
)

log = logging.getLogger(__name__)

SHEET_SUFFIX = ".csv"
ANNOTATION_EXPORT = build_schema(
    instance_save_id=LONG,
    patient_save_id=LONG,
    instance_id=TEXT,
    annotator=TEXT,
    annotated_prediction=TEXT,
    affirmed=INT,
    annotator_comment=TEXT,
    patient_id=TEXT,
    assessment=TEXT,
    assessed_origin=TEXT,
    assessor_comment=TEXT,
)


def load_workbook(
    workbook: Folder,
    store: Folder,
    catalog_prefix: str = "review",
    schemas: Mapping[str, StructType] = WAREHOUSE_TABLES,
) -> dict[str, DataFrame]:
    """Load each sheet ``<name>.csv`` into the catalog table ``<prefix>_data.<name>``.

    The schemas ``<prefix>_data`` and ``<prefix>_annotations`` are created under ``store`` if they
    do not exist. A sheet without a declared schema fails the job before anything is loaded.
    Returns the loaded tables keyed by name.
    """
    spark = workbook.spark
    sheets = [
        name.removesuffix(SHEET_SUFFIX) for (name,) in workbook.find(f"*{SHEET_SUFFIX}")
    ]
    if undeclared := sorted(set(sheets) - set(schemas)):
        raise ValueError(f"no schema is declared for the sheets {undeclared}")
    schema = _create_schema(store, catalog_prefix, "data")
    loaded = {}
    for sheet in sheets:
        with logged_step(log, f"sheet {sheet}"):
            df = read_csv(
                spark, f"{workbook.path}/{sheet}{SHEET_SUFFIX}", schemas[sheet]
            )
            table = f"{schema}.`{sheet}`"
            loaded[sheet] = _replace_catalog_table(table, df, store / "data" / sheet)
    publish_annotations_to_catalog(store, catalog_prefix)
    return loaded


def publish_annotations_to_catalog(
    store: Folder, catalog_prefix: str = "review"
) -> None:
    """Publish a snapshot of a review folder's two annotation tables to their catalog schema."""
    tables = AnnotationTables(store)
    schema = _create_schema(store, catalog_prefix, "annotations")
    for table in (tables.instances, tables.patients):
        name = table.folder.name
        df = table.create_if_absent().read()
        _replace_catalog_table(
            f"{schema}.`{name}`", df, store / "annotations/catalog" / name
        )


def _create_schema(store: Folder, catalog_prefix: str, suffix: str) -> str:
    schema = f"`{catalog_prefix}_{suffix}`"
    location = (store / suffix).path
    store.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {{path}}", path=location
    )
    return schema


def _replace_catalog_table(table: str, df: DataFrame, folder: Folder) -> DataFrame:
    """Write new files before updating the table location, so a failed load leaves it unchanged."""
    spark = df.sparkSession
    location = folder.next_version().path
    df.write.parquet(location)
    if not spark.catalog.tableExists(table):
        return spark.catalog.createTable(table, location, "parquet", df.schema)
    require_columns(spark.table(table), df.schema)
    spark.sql(f"ALTER TABLE {table} SET LOCATION {{location}}", location=location)
    return spark.table(table)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts per column, plus total characters for string columns."""
    spark = next(iter(tables.values())).sparkSession
    key_columns = ["table_name", "column_name"]
    all_columns = create_local_dataframe(
        spark,
        [(table, *field) for table, df in tables.items() for field in df.dtypes],
        build_schema(table_name=TEXT, column_name=TEXT, data_type=TEXT),
    )
    profiles = (
        reduce(
            DataFrame.unionByName, (_unpivot_to_cells(*item) for item in tables.items())
        )
        .groupBy(*key_columns, "value")
        .count()
        .groupBy(key_columns)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(isnull("value"), col("count"))).alias("n_null"),
            count("value").alias("n_distinct"),
            F.sum(length("value") * col("count")).alias("total_chars"),
        )
    )
    return (
        all_columns.join(profiles, key_columns, "left")
        .fillna(0)
        .withColumn(
            "total_chars", when(col("data_type") == "string", col("total_chars"))
        )
        .drop("data_type")
    )


def _unpivot_to_cells(table: str, df: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so these equal values cast to the same string.
    string_casts = {
        name: (df[name] + 0 if dtype == "double" else df[name]).cast("string")
        for name, dtype in df.dtypes
        if dtype != "string"
    }
    cells = df.withColumns(string_casts).unpivot([], None, "column_name", "value")
    return cells.withColumn("table_name", lit(table))


def read_review_status(
    spark: SparkSession, mentions: DataFrame, instance_file: str, patient_file: str
) -> DataFrame:
    """Derive review status from the two files of earlier reviews; a missing file counts as empty."""
    return get_review_status(
        mentions,
        read_csv_if_present(spark, instance_file, INSTANCE_SAVES),
        read_csv_if_present(spark, patient_file, PATIENT_SAVES),
    )


def export_annotations(
    instance_saves: DataFrame, patient_saves: DataFrame, codes: CodeLists, path: str
) -> DataFrame:
    """Overwrite the CSV export of annotations joined to their assessments, and read it back."""
    joined = join_annotations_to_assessments(instance_saves, patient_saves, codes)
    output_path = write_csv(enforce_schema(joined, ANNOTATION_EXPORT), path)
    log.info("annotations exported to %s", output_path)
    return read_csv(joined.sparkSession, path, ANNOTATION_EXPORT)
