"""Read and write lexicon text files with one keyword or rule per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ltrim, posexplode, split

from chartsift.sources.folders import Folder
from chartsift.sources.frames import collect_bounded

KEYWORD_FILE = "keywords.txt"
TERM_FILE = "terms.txt"
EXCLUSION_FILE = "exclusions.txt"

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file into ``line_no`` (1-based) and ``line_text`` columns."""
    lines = split(ltrim("value", lit(_BYTE_ORDER_MARK)), "\n")
    return (
        spark.read.schema("value string")
        .text(path, wholetext=True)
        .select(posexplode(lines).alias("position", "line_text"))
        .select((col("position") + 1).cast("bigint").alias("line_no"), "line_text")
    )


def write_keyword_file(lines_df: DataFrame, folder: Folder) -> str:
    """Write keyword lines to the folder's keyword file and return its path."""
    phrases = (text.replace("\n", " ") for text in _collect_sorted_lines(lines_df))
    return folder.write_file(KEYWORD_FILE, "\n".join(phrases) + "\n")


def write_rule_file(lines_df: DataFrame, folder: Folder, name: str) -> str:
    """Write rule lines in order, escaping newlines within patterns, and return the file path."""
    rules = (
        text.rstrip("\n").replace("\n", r"\n")
        for text in _collect_sorted_lines(lines_df)
    )
    return folder.write_file(name, "\n".join(rules) + "\n")


def _collect_sorted_lines(lines_df: DataFrame) -> list[str]:
    rows = collect_bounded(lines_df.select("line_no", "line_text"), "lexicon lines")
    return [text for _, text in sorted(rows)]
