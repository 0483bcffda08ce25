"""Feature hashing for marked contexts, using Spark's built-in string functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    floor,
    lit,
    log2,
    pmod,
    regexp_extract,
    reverse,
    rtrim,
    split,
    substr,
    substring_index,
    transform,
    trim,
)

from chartsift.functions.columns import prevent_inlining
from chartsift.functions.markers import CLOSE, OPEN, to_model_input

# Indices below N_CLAUSE_FEATURES encode the clause around the term; the rest are token features.
N_FEATURES, N_CLAUSE_FEATURES = 1 << 17, 1 << 15
MAX_CLAUSE_TOKENS = 8
PHRASE_TOKENS = 3


def with_features(df: DataFrame, text_col: Column | str) -> DataFrame:
    """Add ``inputs``, the case-sensitive feature indices of all tokens in the model input.

    Each token is hashed with its side of the term and its bucketed distance from it. Most of the
    signal is close to the term, so the nearest tokens in its sentence and the adjacent n-grams get
    additional features. Text without a marker is treated as entirely preceding the term.
    """
    head = substring_index("_kept", OPEN, 1)
    rest = substr("_kept", F.length(head) + len(OPEN) + 1)
    term = substring_index(rest, CLOSE, 1)
    parts = {
        "_head": head,
        "_term": term,
        "_tail": substr(rest, F.length(term) + len(CLOSE) + 1),
    }
    features = concat(
        _token_features("head", reverse(split("_head", " "))),
        _token_features("term", split("_term", " ")),
        _token_features("tail", split("_tail", " ")),
        _clause_features(),
    )
    return (
        df.withColumn("_kept", coalesce(to_model_input(text_col), lit("")))
        .withColumns({name: trim(part) for name, part in parts.items()})
        .withColumns(
            {"_before": _clause_before("_head"), "_after": _clause_after("_tail")}
        )
        .select(*df.columns, prevent_inlining(array_distinct(features)).alias("inputs"))
    )


def _token_features(side: str, tokens_by_distance: Column) -> Column:
    def hash_token(token: Column, distance: Column) -> Column:
        distance_bucket = floor(log2(distance + 1) / 2)
        return pmod(
            F.hash(lit(side), distance_bucket, token), N_FEATURES - N_CLAUSE_FEATURES
        )

    return transform(
        tokens_by_distance, lambda token, i: N_CLAUSE_FEATURES + hash_token(token, i)
    )


def _clause_features() -> Column:
    def hash_feature(namespace: str, *values: Column) -> Column:
        return pmod(F.hash(lit(namespace), *values), N_CLAUSE_FEATURES)

    ngram_features = [
        hash_feature(
            f"{side} {length}", substring_index(f"_{side}", " ", direction * length)
        )
        for side, direction in (("before", -1), ("after", 1))
        for length in range(1, PHRASE_TOKENS + 1)
    ]
    adjacent_tokens = substring_index("_before", " ", -1), substring_index(
        "_after", " ", 1
    )
    prev_token_feature = hash_feature("previous", substring_index("_head", " ", -1))
    return concat(
        transform(split("_before", " "), lambda token: hash_feature("before", token)),
        transform(split("_after", " "), lambda token: hash_feature("after", token)),
        array(
            *ngram_features,
            prev_token_feature,
            hash_feature("around", *adjacent_tokens),
            hash_feature("bias"),
        ),
    )


def _clause_before(head_col: str) -> Column:
    sentence = concat(head_col, lit(" "))
    for sentence_end in (". ", "! ", "? "):
        sentence = substring_index(sentence, sentence_end, -1)
    return substring_index(rtrim(sentence), " ", -MAX_CLAUSE_TOKENS)


def _clause_after(tail_col: str) -> Column:
    return substring_index(
        regexp_extract(tail_col, r".*?[.!?](?= )|.*", 0), " ", MAX_CLAUSE_TOKENS
    )
