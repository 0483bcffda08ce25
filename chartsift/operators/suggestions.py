"""Lexicon expansion: suggest unknown words that occur in the same contexts as known terms.

Uses mutual bootstrapping (Riloff and Jones, 1999). Known terms identify informative contexts,
those contexts identify new terms, and the new terms are treated as known in the next iteration.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    negative,
    rlike,
    sequence,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from chartsift.functions.arrays import bind_once
from chartsift.functions.columns import prevent_inlining
from chartsift.functions.sentences import PLAIN
from chartsift.operators.categories import TermMap
from chartsift.operators.lookups import LookupTable
from chartsift.operators.rules import RuleSet
from chartsift.sources.workspace import checkpoint_dataframe

_BLOCKING_KEY_LENGTH = 3


@dataclass(frozen=True)
class SuggestionThresholds:
    """Thresholds for selecting informative contexts and suggesting words.

    A context is informative if known terms account for at least ``min_terms`` and at least
    ``min_share`` of its distinct words. Each word counts once; otherwise a frequent unknown term
    would make its own contexts look uninformative. A word is suggested if it occurs in at least
    ``min_contexts`` informative contexts and scores at least ``min_score``. It is a spelling
    variant of a term if their edit distance is at most ``max_edit_share`` of the term's length.
    """

    min_terms: int = 3
    min_share: float = 0.4
    min_contexts: int = 3
    min_score: float = 0.35
    max_edit_share: float = 0.35


def count_word_contexts(notes: DataFrame) -> DataFrame:
    """Count occurrences, ``n``, per ``word`` and ``context`` (two words before and one after).

    Only counts are shuffled. Duplicate rows are counted each time, as are copied-forward notes.
    """

    def extract_contexts(words: Column) -> Column:
        def build_word_context(word: Column, i: Column) -> Column:
            context_tokens = (
                get(words, i - 2),
                get(words, i - 1),
                lit("_"),
                get(words, i + 1),
            )
            return struct(
                word.alias("word"), concat_ws(" ", *context_tokens).alias("context")
            )

        return transform(words, build_word_context)

    return (
        notes.select(inline(PLAIN.sentences("note_text")))
        .select(inline(bind_once(_words("sentence"), extract_contexts)))
        .groupBy("word", "context")
        .agg(F.count("*").alias("n"))
    )


def suggest_terms(
    notes: DataFrame,
    rules: RuleSet,
    term_map: TermMap,
    thresholds: SuggestionThresholds = SuggestionThresholds(),
) -> DataFrame:
    """Suggest words not covered by the rules or term map, with the ``iteration`` that found them.

    ``score`` is the fraction of a word's occurrences that are in informative contexts. Contexts
    distinguish regions poorly, so a spelling variant of a known term (``similar_term``) takes that
    term's category. Other words take the most frequent category of their contexts. The search
    stops when an iteration finds no new words.
    """
    context_counts = checkpoint_dataframe(count_word_contexts(notes))
    unknown_words = checkpoint_dataframe(
        _find_unknown_words(context_counts, rules, term_map)
    )
    known_terms = term_map.pairs().withColumnRenamed("norm_term", "word")
    suggestions = []
    for iteration in count(1):
        informative_contexts = checkpoint_dataframe(
            _find_informative_contexts(context_counts, known_terms, thresholds)
        )
        candidates = unknown_words.join(known_terms, "word", "left_anti")
        new_terms = checkpoint_dataframe(
            _select_candidates(
                context_counts, informative_contexts, candidates, thresholds
            )
        )
        suggestions.append(new_terms.select(lit(iteration).alias("iteration"), "*"))
        if new_terms.isEmpty():
            break
        known_terms = known_terms.union(new_terms.select("word", "category1"))
    return _categorize_by_spelling(
        reduce(DataFrame.union, suggestions), term_map, thresholds
    )


def _words(column: str) -> Column:
    """Tokenize into lowercase runs of Unicode letters, so accented words are not split."""
    return array_remove(split(lower(column), r"\P{L}+"), "")


def _find_unknown_words(
    context_counts: DataFrame, rules: RuleSet, term_map: TermMap
) -> DataFrame:
    known_words = term_map.entries.select(explode(_words("norm_term")).alias("word"))
    is_matched = exists(
        rules.worth_trying("word"), lambda rule: rlike("word", rule["pattern"])
    )
    return (
        context_counts.groupBy("word")
        .agg(F.sum("n").alias("n_occurrences"))
        .withColumn("is_matched", prevent_inlining(is_matched))
        .filter("NOT is_matched")
        .join(known_words, "word", "left_anti")
        .drop("is_matched")
    )


def _find_informative_contexts(
    context_counts: DataFrame, known_terms: DataFrame, thresholds: SuggestionThresholds
) -> DataFrame:
    """Return the informative contexts, each with the most frequent category of its known terms."""
    categories = known_terms.groupBy("word").agg(F.min("category1").alias("category1"))
    return (
        LookupTable(categories, "word")
        .join(context_counts, "left")
        .groupBy("context", "category1")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_words"))
        .groupBy("context")
        .agg(
            _weighted_mode("category1").alias("category1"),
            F.sum(when(isnotnull("category1"), col("n_words"))).alias("n_known"),
            F.sum("n_words").alias("n_seen"),
        )
        .filter(col("n_known") >= thresholds.min_terms)
        .filter(col("n_known") >= thresholds.min_share * col("n_seen"))
        .select("context", "category1")
    )


def _select_candidates(
    context_counts: DataFrame,
    informative_contexts: DataFrame,
    candidates: DataFrame,
    thresholds: SuggestionThresholds,
) -> DataFrame:
    """Return the candidates that meet the ``min_contexts`` and ``min_score`` thresholds."""
    return (
        LookupTable(informative_contexts, "context")
        .join(context_counts, "inner")
        .groupingSets(
            [("word", "category1"), ("word", "context")], "word", "category1", "context"
        )
        .agg(F.sum("n").alias("n"))
        .groupBy("word")
        .agg(
            _weighted_mode("category1").alias("category1"),
            _weighted_mode("context").alias("usual_context"),
            F.count("context").alias("n_contexts"),
            F.sum(when(isnotnull("context"), col("n"))).alias("n_telling"),
        )
        .join(candidates, "word")
        .withColumn("score", col("n_telling") / col("n_occurrences"))
        .filter(
            (col("n_contexts") >= thresholds.min_contexts)
            & (col("score") >= thresholds.min_score)
        )
        .drop("n_telling")
    )


def _weighted_mode(column: str) -> Column:
    """Aggregate to the non-null value with the highest ``n``, breaking ties by smallest value."""
    return min_by(column, when(isnotnull(column), struct(negative("n"), column)))


def _categorize_by_spelling(
    suggestions: DataFrame, term_map: TermMap, thresholds: SuggestionThresholds
) -> DataFrame:
    """Assign each spelling variant the category of its nearest known term.

    If a term that allows k edits is split into k + 1 segments, at least one appears unchanged in
    the variant. Segment prefixes serve as blocking keys, so a word is only compared with terms
    that share a key with it.
    """
    term_length = length("norm_term")
    n_segments = floor(term_length * thresholds.max_edit_share) + 1

    def get_segment_prefix(i: Column) -> Column:
        start, end = (
            floor(term_length * boundary / n_segments) for boundary in (i, i + 1)
        )
        return substr(
            "norm_term", start + 1, least(end - start, lit(_BLOCKING_KEY_LENGTH))
        )

    def get_ngrams_at(start: Column) -> Column:
        return array(
            *(substr("word", start, lit(n + 1)) for n in range(_BLOCKING_KEY_LENGTH))
        )

    term_keys = transform(sequence(lit(0), n_segments - 1), get_segment_prefix)
    word_keys = flatten(transform(sequence(lit(1), length("word")), get_ngrams_at))
    nearest_terms = (
        suggestions.select("word", explode(array_distinct(word_keys)).alias("piece"))
        .join(term_map.pairs().withColumn("piece", explode(term_keys)), "piece")
        .withColumn(
            "edit_share", try_divide(levenshtein("word", "norm_term"), term_length)
        )
        .filter(col("edit_share") <= thresholds.max_edit_share)
        .groupBy("word")
        .agg(F.min(struct("edit_share", "norm_term", "category1")).alias("nearest"))
    )
    return (
        suggestions.join(nearest_terms, "word", "left")
        .withColumn("category1", coalesce("nearest.category1", "category1"))
        .select(*suggestions.columns, col("nearest.norm_term").alias("similar_term"))
    )
