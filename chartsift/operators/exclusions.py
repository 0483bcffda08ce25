"""Exclusion rules flag uses of a term that do not describe a patient. They never drop rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
)

from chartsift.functions.columns import prevent_inlining
from chartsift.functions.sentences import PLAIN, SentenceSplitter
from chartsift.operators.categories import NO_CATEGORY
from chartsift.operators.contexts import (
    context,
    find_instances_with_context,
    raw_context,
)
from chartsift.operators.matching import (
    find_instances,
    find_note_matches,
    select_note_texts,
)
from chartsift.operators.rules import RuleSet

_FLAG_COLUMNS = ["instance_id", "excluded_term", "excluded_category"]


def is_flagged() -> Column:
    return col("excluded_category") != NO_CATEGORY


def flag_by_context(instances: DataFrame, exclusions: RuleSet) -> DataFrame:
    """Add ``excluded_term`` and ``excluded_category`` to instances that have context columns.

    The values come from the leftmost match of the first rule that matches anywhere in the context.
    """

    def find_leftmost_match(pattern: str) -> Column:
        return get(array_remove(regexp_extract_all(text, lit(pattern), 0), ""), 0)

    def apply_rule(rule: Column) -> Column:
        match = exclusions.apply(rule["rule_no"], find_leftmost_match)
        return struct(match.alias("raw_term"), rule["identifier"].alias("identifier"))

    text = context()
    rule_results = transform(exclusions.worth_trying(raw_context()), apply_rule)
    return _with_flags(
        instances, F.filter(rule_results, lambda match: isnotnull(match["raw_term"]))
    )


def flag_by_span(
    instances: DataFrame,
    notes: DataFrame,
    exclusions: RuleSet,
    splitter: SentenceSplitter = PLAIN,
) -> DataFrame:
    """Like :func:`flag_by_context`, but use matches in the whole note that overlap the instance.

    The range join within each note is rewritten as an equi-join by binning offsets into blocks of
    the maximum sentence length, so each instance is compared only with nearby exclusion matches.
    """
    start = col("span_start")
    end = col("span_end")
    first_block, last_block = (
        floor(offset / splitter.max_length) for offset in (start, end)
    )
    identifier = exclusions.at("rule_no")["identifier"].alias("identifier")
    match_struct = struct("rule_no", start, end, "raw_term", identifier)
    matches_by_block = (
        find_note_matches(select_note_texts(notes), exclusions)
        .withColumn("block", explode(sequence(first_block - 1, last_block)))
        .groupBy("note_id", "block")
        .agg(sort_array(collect_set(match_struct)).alias("nearby"))
    )
    joined = instances.withColumn("block", first_block).join(
        matches_by_block, ["note_id", "block"], "left"
    )
    overlapping = F.filter(
        "nearby",
        lambda match: (match["span_start"] <= end) & (match["span_end"] >= start),
    )
    return _with_flags(joined, overlapping).drop("block", "nearby")


def compute_context_flags(
    notes: DataFrame,
    rules: RuleSet,
    exclusions: RuleSet,
    splitter: SentenceSplitter = PLAIN,
) -> DataFrame:
    """Return the exclusion phrase found in each instance's context, if any."""
    instances = find_instances_with_context(select_note_texts(notes), rules, splitter)
    return flag_by_context(instances, exclusions).select(_FLAG_COLUMNS)


def compute_span_flags(
    notes: DataFrame,
    rules: RuleSet,
    exclusions: RuleSet,
    splitter: SentenceSplitter = PLAIN,
) -> DataFrame:
    """Return the exclusion phrase that overlaps each instance's span, if any."""
    instances = find_instances(select_note_texts(notes), rules, splitter)
    return flag_by_span(instances, notes, exclusions, splitter).select(_FLAG_COLUMNS)


def _with_flags(instances: DataFrame, matches: Column) -> DataFrame:
    """Add the exclusion columns from the first of each instance's ``matches``."""
    flags = {
        "excluded_term": coalesce("exclusion.raw_term", lit(NO_CATEGORY)),
        "excluded_category": coalesce("exclusion.identifier", lit(NO_CATEGORY)),
    }
    first_match = prevent_inlining(get(matches, 0))
    return (
        instances.withColumn("exclusion", first_match)
        .withColumns(flags)
        .drop("exclusion")
    )
