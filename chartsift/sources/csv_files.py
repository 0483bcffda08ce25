"""Lossless reading and writing of CSV files with headers.

Quotes are escaped by doubling, as in RFC 4180. Nulls are written as empty fields and empty strings
as ``""``. Leading and trailing whitespace, backslashes and embedded line breaks are preserved.
Multiline CSV files are not splittable, so large tables should be supplied as a folder of files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartsift.sources.folders import SUCCESS_MARKER_OPTIONS, Folder
from chartsift.sources.frames import create_local_dataframe

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write the DataFrame as a new version under ``path`` and return the output path."""
    output_path = Folder(df.sparkSession, path).next_version().path
    df.write.options(**_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS).csv(
        output_path, lineSep="\n"
    )
    return output_path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, a folder of CSV files, or the latest version written by :func:`write_csv`.

    The read fails if a header does not match the schema or a record is malformed.
    """
    folder = Folder(spark, path)
    input_path = (folder.latest_version() or folder).path
    # Spark replaces unquoted empty fields with nullValue and then parses that token as null.
    # Using a token that matches no real value preserves quoted empty strings.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    reader = reader.options(
        multiLine=True, lineSep=_detect_line_separator(spark, input_path)
    )
    return reader.csv(input_path, enforceSchema=False, mode="FAILFAST")


def read_csv_if_present(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_csv`, but return an empty DataFrame if the path does not exist."""
    if Folder(spark, path).find("."):
        return read_csv(spark, path, schema)
    return create_local_dataframe(spark, [], schema)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the header's line ending. Spark's auto-detection would alter embedded line breaks."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"
