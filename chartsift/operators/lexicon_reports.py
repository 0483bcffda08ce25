"""Reports for maintainers of the keywords, rules and term map."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    get,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    min_by,
    size,
    struct,
    when,
)

from chartsift.functions.columns import complex_literal
from chartsift.functions.measures import distinct_sketch
from chartsift.operators.categories import TermMap
from chartsift.operators.contexts import find_instances_with_context
from chartsift.operators.exclusions import flag_by_context, flag_by_span, is_flagged
from chartsift.operators.keywords import Phrase, flag_hits
from chartsift.operators.matching import (
    find_instances,
    select_note_texts,
    find_sentence_matches,
    with_instance_columns,
)
from chartsift.operators.rules import Rule, RuleSet
from chartsift.sources.frames import create_local_dataframe
from chartsift.sources.schemas import INT, LONG, TEXT, build_schema

_SPAN_KEY = "note_id", "span_start", "span_end"


def compute_rule_yield(notes: DataFrame, rules: RuleSet) -> DataFrame:
    """Count matches, notes, spans won by precedence and exclusive spans per rule, even if zero."""
    rule_stats = (
        find_sentence_matches(select_note_texts(notes), rules)
        .groupBy(*_SPAN_KEY)
        .agg(collect_set("rule_no").alias("contenders"))
        .withColumn("rule_no", explode("contenders"))
        .groupBy("rule_no")
        .agg(
            F.count("*").alias("n_matches"),
            count_distinct("note_id").alias("n_notes"),
            count_if(col("rule_no") == array_min("contenders")).alias("n_won"),
            count_if(size("contenders") == 1).alias("n_sole"),
        )
    )
    all_rules = create_local_dataframe(
        notes.sparkSession,
        [
            (rule_no, rule.line_no, rule.identifier)
            for rule_no, rule in enumerate(rules)
        ],
        build_schema(rule_no=INT, line_no=LONG, identifier=TEXT),
    )
    return all_rules.join(rule_stats, "rule_no", "left").drop("rule_no").fillna(0)


def find_unmapped_terms(
    notes: DataFrame, rules: RuleSet, term_map: TermMap
) -> DataFrame:
    """Return matched terms that have no category, with their counts and most frequent spelling.

    A single grouping-sets aggregation counts each term's instances by note, patient and spelling.
    """
    instances = term_map.unmapped(
        find_instances(select_note_texts(notes, "patient_id"), rules)
    )
    dimensions = "note_id", "patient_id", "matched_term"
    is_spelling = isnotnull("matched_term")
    count = col("count")
    frequency_desc = when(is_spelling, struct(-count, "matched_term"))
    return (
        instances.groupingSets(
            [("norm_term", dim) for dim in dimensions], "norm_term", *dimensions
        )
        .count()
        .groupBy("norm_term")
        .agg(
            F.sum(when(is_spelling, count)).alias("n_instances"),
            F.count("note_id").alias("n_notes"),
            F.count("patient_id").alias("n_patients"),
            min_by("matched_term", frequency_desc).alias("usual_spelling"),
        )
    )


def find_recall_gaps(
    notes: DataFrame, rules: RuleSet, phrases: Sequence[Phrase]
) -> DataFrame:
    """Count the notes and patients per term that the rules match but the keyword search misses."""
    n_notes = F.sum("n_notes")
    n_found = F.sum("n_found")
    is_missed_patient = isnotnull("patient_id") & (col("n_found") == 0)
    return (
        with_instance_columns(find_sentence_matches(flag_hits(notes, phrases), rules))
        .select("norm_term", "patient_id", "note_id", "is_hit")
        .distinct()
        .groupBy("norm_term", "patient_id")
        .agg(F.count("*").alias("n_notes"), count_if("is_hit").alias("n_found"))
        .groupBy("norm_term")
        .agg(
            n_notes.alias("n_notes"),
            (n_notes - n_found).alias("n_missed"),
            (n_found / n_notes).alias("recall_score"),
            count_if(is_missed_patient).alias("n_lost_patients"),
        )
    )


def compute_exclusion_impact(
    notes: DataFrame, rules: RuleSet, exclusions: RuleSet
) -> DataFrame:
    """Count context flags per exclusion category and term, and how many have no span-level flag."""
    instances = find_instances_with_context(
        select_note_texts(notes, "patient_id"), rules
    )
    context_flags = flag_by_context(instances, exclusions).select(
        *_SPAN_KEY,
        "patient_id",
        "norm_term",
        col("excluded_category").alias("context_category")
    )
    term_total = F.sum("n_flagged").over(Window.partitionBy("norm_term"))
    return (
        flag_by_span(context_flags, notes, exclusions)
        .groupBy("context_category", "norm_term")
        .agg(
            F.count("*").alias("n_flagged"),
            count_if(~is_flagged()).alias("n_bystanders"),
            count_distinct("patient_id").alias("n_patients"),
        )
        .withColumnRenamed("context_category", "excluded_category")
        .withColumn("share_of_term", col("n_flagged") / term_total)
        .filter(is_flagged())
    )


def compute_rule_change_impact(
    notes: DataFrame, old_rules: RuleSet, new_rules: RuleSet
) -> DataFrame:
    """Return the instances added, removed or relabelled between ``old_rules`` and ``new_rules``.

    The notes are scanned once, and patterns shared by both rule sets are evaluated only once.
    """
    patterns = sorted({rule.pattern for rule in (*old_rules, *new_rules)})
    combined_rules = RuleSet(
        Rule(index, pattern, "") for index, pattern in enumerate(patterns)
    )

    def resolve_identifier(rules: RuleSet) -> Column:
        first_rule_nos = {
            rule.pattern: rule_no for rule_no, rule in reversed(list(enumerate(rules)))
        }
        rule_no_lookup = complex_literal(
            [first_rule_nos.get(pattern) for pattern in patterns], "array<int>"
        )
        return rules.at(F.min(get(rule_no_lookup, "rule_no")))["identifier"]

    change_kind = (
        when(isnull("old_identifier"), "added")
        .when(isnull("new_identifier"), "removed")
        .otherwise("relabelled")
        .alias("change_kind")
    )
    changed_spans = (
        find_sentence_matches(select_note_texts(notes), combined_rules)
        .groupBy(*_SPAN_KEY, "raw_term")
        .agg(
            resolve_identifier(old_rules).alias("old_identifier"),
            resolve_identifier(new_rules).alias("new_identifier"),
        )
        .filter("old_identifier IS DISTINCT FROM new_identifier")
    )
    return with_instance_columns(changed_spans).select(
        "instance_id",
        "note_id",
        "norm_term",
        change_kind,
        "old_identifier",
        "new_identifier",
    )


def estimate_term_coverage(notes: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each term's exact instance count and approximate distinct note and patient counts."""
    return (
        find_instances(select_note_texts(notes, "patient_id"), rules)
        .groupBy("norm_term")
        .agg(
            F.count("*").alias("n_instances"),
            hll_sketch_estimate(distinct_sketch("note_id")).alias("approx_notes"),
            hll_sketch_estimate(distinct_sketch("patient_id")).alias("approx_patients"),
        )
    )
