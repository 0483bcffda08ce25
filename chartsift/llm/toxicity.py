"""Toxicity scoring with a subsequence-kernel SVM trained on labelled sentences.

A toxic word is a small part of a sentence, so a sentence-level kernel would dilute its signal.
Instead, a sentence's margin is the maximum over its words, as in Andrews et al., "Support Vector
Machines for Multiple-Instance Learning" (2002). Training alternates between finding each labelled
sentence's top-scoring word in Spark and refitting the SVM on those words. Logistic calibration then
converts a text's word margins into a probability.

Obfuscated words are handled in two ways. Punctuation between letters and whitespace between single
letters are removed before scoring. Inserted and repeated letters are handled by the kernel.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    lit,
    octet_length,
    row_number,
    split,
    xxhash64,
)

from chartsift.llm.batches import (
    Ragged,
    lengths_to_offsets,
    make_arrow_udf,
    slice_batches,
)
from chartsift.llm.simhash import hash_shingles
from chartsift.llm.string_kernel import WordMachine
from chartsift.llm.words import WordCache
from chartsift.sources.workspace import checkpoint_dataframe

THRESHOLD = 0.7
# Longer words are scored in sliding windows of this many characters, with 50% overlap.
WINDOW = 24
STEM_LENGTHS = 3, 4, 5, 6, 7, WINDOW + 1
# Limits on what training collects to the driver, regardless of input size.
MAX_STEMS = 20_000
MAX_WORDS_PER_ROUND = 2_000
SENTENCES_PER_TOXIC_DOCUMENT = 10

_SENTENCE_END = r"(?<=[.!?])\s+|\n"
_WORD_STATS_SCHEMA = "word string, margin double, hits double, n_words bigint"
_NO_WORD_MARGIN = -9.0
_FALSE_NEGATIVE_COST = 4.0
_NUM_MINHASHES = 16
# Training scans the sample many times, so partition it by data size rather than cluster size.
_SAMPLE_BYTES_PER_TASK = 2 << 20
_TOXIC_DOCUMENTS_PER_TASK = 500

WordScorer = Callable[[Sequence[str]], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the coefficients that map a text's word statistics to log odds."""

    machine: WordMachine
    calibration: tuple[float, ...]

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a ``score`` in [0, 1] for ``text``, and ``predicted`` (1 if score >= threshold).

        Rows are scored independently, without a shuffle. Text that is null or has no words scores
        as text with no toxic words. Existing columns with these names are replaced; others are kept.
        """
        scored = docs.withColumn("score", self._probability(docs.sparkSession))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.filter(self._probability(docs.sparkSession) < threshold)

    def _probability(self, spark: SparkSession) -> Column:
        extract_stats = _WordStatsExtractor(self.machine.margins)
        coefficients = np.array(self.calibration)

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _build_calibration_features(extract_stats(texts)) @ coefficients
                )
            )

        return make_arrow_udf(spark, predict_proba, "double")("text")


def train_on_sentences(
    sentences: DataFrame,
    max_examples: int = 500_000,
    n_landmarks: int = 512,
    rounds: int = 3,
) -> ToxicityModel:
    """Train on sentences with a ``text`` column and a ``toxic`` label of 0 or 1.

    Samples at most ``max_examples`` distinct rows, with a fifth of that quota for toxic rows. Rows
    with null text or any other label are dropped. With no toxic examples, the model flags nothing.
    """
    sample = _sample(sentences, max_examples)
    return _fit_calibration(_fit_word_svm(sample, n_landmarks, rounds), sample)


def train_on_documents(
    docs: DataFrame, max_examples: int = 15_000, n_landmarks: int = 512, rounds: int = 3
) -> ToxicityModel:
    """Train like ``train_on_sentences``, but from document-level labels.

    Near-duplicates within the sample count only once.
    """
    sample = _deduplicate_by_minhash(_sample(docs, max_examples))
    sentences = checkpoint_dataframe(label_sentences(sample))
    return _fit_calibration(_fit_word_svm(sentences, n_landmarks, rounds), sample)


def label_sentences(docs: DataFrame) -> DataFrame:
    """Derive sentence labels from distinct labelled documents.

    Every sentence in a clean document is labelled clean. In a toxic document, only the few sentences
    whose words are most associated with toxic documents are labelled toxic, and only if their lower
    confidence bound at least doubles the prior odds. The remaining sentences are left unlabelled,
    as are all sentences in a mislabelled document.
    """
    n_toxic, n_docs = docs.agg(count_if(col("toxic") == 1), count("*")).first()
    doubled_odds_prob = lit(2 * n_toxic / max(n_docs + n_toxic, 1))
    sentence = explode(split("text", _SENTENCE_END)).alias("text")
    keyed = docs.withColumn("document", xxhash64("text"))
    sentences = keyed.select("document", sentence, "toxic")
    evidence = _compute_word_stats(docs.sparkSession, _build_stem_scorer(docs)).margin
    rank_window = Window.partitionBy("document").orderBy(desc("evidence"), "text")
    min_evidence = greatest(
        0.6 * first("evidence").over(rank_window), doubled_odds_prob
    )
    is_top_ranked = row_number().over(rank_window) <= SENTENCES_PER_TOXIC_DOCUMENT
    is_toxic = is_top_ranked & (col("evidence") >= min_evidence)
    toxic = sentences.filter("toxic = 1").withColumn("evidence", evidence)
    toxic = toxic.withColumn("is_telling", is_toxic).filter("is_telling")
    toxic = toxic.select("text", "toxic").coalesce(
        n_toxic // _TOXIC_DOCUMENTS_PER_TASK + 1
    )
    return toxic.union(sentences.filter("toxic = 0").drop("document"))


def _sample(examples: DataFrame, max_examples: int) -> DataFrame:
    """Sample the lowest-hash distinct examples per label. Only sampled texts are shuffled."""
    labelled = examples.select("text", col("toxic").try_cast("int").alias("toxic"))
    keyed = labelled.dropna().withColumn("key", xxhash64("text", "toxic"))
    size = octet_length("text").alias("size")
    keys = checkpoint_dataframe(keyed.select("key", "toxic", size).distinct())
    quotas = max_examples - max_examples // 5, max_examples // 5
    clean_keys, toxic_keys = (
        keys.filter(col("toxic") == label).orderBy("key").limit(quota)
        for label, quota in enumerate(quotas)
    )
    sampled_keys = checkpoint_dataframe(clean_keys.union(toxic_keys))
    n_partitions = (
        sampled_keys.agg(F.sum("size")).first()[0] or 0
    ) // _SAMPLE_BYTES_PER_TASK + 1
    sample = keyed.join(broadcast(sampled_keys), ["key", "toxic"], "left_semi")
    return checkpoint_dataframe(
        sample.dropDuplicates(["key"]).select("text", "toxic").coalesce(n_partitions)
    )


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Keep documents that have the lowest key within their label for most of their MinHash values.

    Otherwise, every word in a heavily duplicated toxic document would appear toxic.
    """
    keyed = sample.withColumn("key", xxhash64("text", "toxic"))
    signature = make_arrow_udf(
        sample.sparkSession, _compute_minhash_signatures, "array<bigint>"
    )("text")
    canonical_keys = (
        keyed.select("key", "toxic", explode(signature).alias("least_hash"))
        .groupBy("toxic", "least_hash")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
        .filter(col("count") > _NUM_MINHASHES / 2)
    )
    return keyed.join(
        broadcast(checkpoint_dataframe(canonical_keys)), "key", "left_semi"
    ).drop("key")


def _compute_minhash_signatures(texts: pa.Array) -> pa.Array:
    multipliers = (
        np.random.default_rng(0).integers(1 << 64, size=_NUM_MINHASHES, dtype=np.uint64)
        | 1
    )
    hashes = hash_shingles(texts, 3)
    starts = hashes.bounds[:-1][hashes.lengths > 0]
    minhashes = np.array(
        [
            np.minimum.reduceat(hashes.values * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    offsets = lengths_to_offsets(_NUM_MINHASHES * (hashes.lengths > 0))
    return pa.ListArray.from_arrays(offsets, minhashes.T.ravel().view(np.int64))


def _fit_word_svm(sentences: DataFrame, n_landmarks: int, rounds: int) -> WordMachine:
    """Fit the SVM, reselecting positive words and accumulating hard negatives in each round."""
    scorer, negatives = _build_stem_scorer(sentences), {}
    for _ in range(max(rounds, 1)):
        positives, hard_negatives = _count_top_scoring_words(sentences, scorer)
        negatives = {
            word: max(n, negatives.pop(word, 0)) for word, n in hard_negatives.items()
        } | negatives
        top_positives = list(positives)[: n_landmarks // 2]
        examples = [(word, 1, n) for word, n in positives.items()]
        examples += [(word, -1, n) for word, n in negatives.items()]
        # Augment positives with an inserted character to extend the margin to such obfuscations.
        examples += [
            (f"{word[:pos]}*{word[pos:]}", 1, positives[word] / len(word))
            for word in top_positives
            for pos in range(1, len(word))
            if word not in negatives
        ]
        words, labels, counts = (
            np.array([row[k] for row in examples]) for k in range(3)
        )
        landmarks = list(dict.fromkeys([*top_positives, *negatives]))[:n_landmarks]
        svm = WordMachine.fit(words, labels, _FALSE_NEGATIVE_COST * counts, landmarks)
        scorer = svm.margins
    return svm


def _count_top_scoring_words(
    sentences: DataFrame, scorer: WordScorer
) -> tuple[dict, dict]:
    """Count sentences by top-scoring word; return the most frequent positives and hardest negatives.

    A positive must score above zero, since only then do clean sentences containing it count
    against it.
    """
    word_stats = sentences.select(
        "toxic", _compute_word_stats(sentences.sparkSession, scorer).alias("found")
    )
    word_counts = checkpoint_dataframe(
        word_stats.filter("found.word != ''")
        .groupBy("toxic", "found.word")
        .agg(count("*").alias("n"), F.max("found.margin").alias("margin"))
    )
    positives = word_counts.filter("toxic = 1 AND margin > 0").orderBy(
        desc("n"), "word"
    )
    hard_negatives = word_counts.filter("toxic = 0").orderBy(
        desc("margin"), desc("n"), "word"
    )
    return tuple(
        dict(ranked.limit(MAX_WORDS_PER_ROUND).select("word", "n").collect())
        for ranked in (positives, hard_negatives)
    )


def _fit_calibration(svm: WordMachine, examples: DataFrame) -> ToxicityModel:
    """Fit logistic calibration by Newton's method, with a weak prior of zero weights and low odds."""
    word_stats = _compute_word_stats(examples.sparkSession, svm.margins).alias("found")
    table = examples.select("toxic", word_stats).toArrow()
    features = _build_calibration_features(table["found"].combine_chunks())
    labels = table["toxic"].to_numpy()
    coefficients = np.zeros(4)
    prior = np.array([-2.0, 0, 0, 0])
    reg_param = 0.3
    for _ in range(50):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + reg_param * (coefficients - prior)
        hessian = features.T * (probs * (1 - probs)) @ features + reg_param * np.eye(4)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return ToxicityModel(svm, tuple(coefficients.round(9).tolist()))


def _build_calibration_features(word_stats: pa.StructArray) -> np.ndarray:
    """Build per-text features: intercept, maximum margin, and toxic word count and density."""
    margin, hits, n_words = (
        word_stats.field(name).to_numpy() for name in ("margin", "hits", "n_words")
    )
    density = np.log1p(500 * hits / (n_words + 100))
    return np.column_stack(
        [np.ones(len(hits)), np.clip(margin, -1, 1), np.log1p(hits), density]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _build_stem_scorer(examples: DataFrame) -> WordScorer:
    """Build an initial word scorer from the toxicity rate of texts containing each word's stem.

    The rate is the lower bound of the Wilson score interval with z = 3.
    """
    counts = examples.mapInArrow(_count_stems, "stem string, toxic bigint, n bigint")
    wilson_lower_bound = expr(
        "(toxic + 4.5 - 3 * sqrt(toxic * (n - toxic) / n + 2.25)) / (n + 9)"
    )
    top_stems = (
        counts.groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .filter("toxic > 0")
        .select("stem", wilson_lower_bound.alias("share"))
        .orderBy(desc("share"), "stem")
        .limit(MAX_STEMS)
        .toArrow()
    )

    def score_words(words: Sequence[str]) -> np.ndarray:
        indices = (
            pc.index_in(stems, top_stems["stem"])
            for stems in _extract_stems(pa.array(words, "str"))
        )
        rates = np.array(
            [top_stems["share"].take(idx).fill_null(0).to_numpy() for idx in indices]
        )
        return rates.max(axis=0)

    return score_words


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    terminated = pc.binary_join_element_wise(words, "", " ")
    return [pc.utf8_slice_codeunits(terminated, 0, length) for length in STEM_LENGTHS]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each stem's total and toxic document frequencies, per batch slice."""
    for batch in slice_batches(batches, "text"):
        tokens = _tokenize(batch["text"])
        labels = batch["toxic"].to_numpy()
        encoded = tokens.flatten().dictionary_encode()
        text_idx = tokens.value_parent_indices()
        stems = pa.concat_arrays(
            _extract_stems(_normalize_tokens(encoded.dictionary))
        ).dictionary_encode()
        stem_idx = stems.indices.to_numpy().reshape(len(STEM_LENGTHS), -1)[
            :, encoded.indices
        ]
        pairs = np.sort(
            stem_idx.astype(np.int64) * len(batch) + text_idx.to_numpy(), axis=None
        )
        stem_idx, text_idx = np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], len(batch)
        )
        n_texts = np.bincount(stem_idx)
        n_toxic = np.bincount(stem_idx, labels[text_idx]).astype(np.int64)
        yield pa.record_batch(
            {"stem": stems.dictionary, "toxic": n_toxic, "n": n_texts}
        )


def _compute_word_stats(spark: SparkSession, scorer: WordScorer) -> Column:
    return make_arrow_udf(spark, _WordStatsExtractor(scorer), _WORD_STATS_SCHEMA)(
        "text"
    )


class _WordStatsExtractor:
    """Computes each text's top ``word`` and ``margin``, soft count of ``hits``, and ``n_words``."""

    def __init__(self, scorer: WordScorer):
        self._scores = scorer
        self._memo = WordCache(self._margins)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        tokens = _tokenize(texts)
        margins = Ragged(
            self._memo(tokens.flatten()).to_numpy(), tokens.offsets.to_numpy()
        )
        top_indices = _argmax_per_row(margins)
        candidates, candidate_scores = self._readings(
            tokens.flatten().take(top_indices)
        )
        soft_hits = np.clip(margins.values + 0.5, 0, 1)
        hits = np.add.reduceat(soft_hits, margins.bounds[:-1], dtype=float)
        word = candidates.take(_argmax_per_row(candidate_scores))
        margin = margins.values[top_indices].astype(float)
        columns = word, margin, hits, margins.lengths.astype(np.int64)
        return pa.StructArray.from_arrays(
            columns, ["word", "margin", "hits", "n_words"]
        )

    def _margins(self, tokens: pa.Array) -> pa.Array:
        _, candidate_scores = self._readings(tokens)
        return pa.array(
            candidate_scores.values[_argmax_per_row(candidate_scores)], pa.float32()
        )

    def _readings(self, tokens: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the candidate words for each token, and their scores.

        Candidates are the normalized token and its alphanumeric runs; long ones are windowed.
        """
        runs = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
        words = pa.concat_arrays([_normalize_tokens(tokens), runs.flatten()])
        token_indices = np.append(np.arange(len(tokens)), runs.value_parent_indices())
        long_indices = np.flatnonzero(pc.utf8_length(words).to_numpy() > WINDOW)
        extra_windows = [
            (token_idx, word[start : start + WINDOW])
            for token_idx, word in zip(
                token_indices[long_indices], words.take(long_indices).to_pylist()
            )
            for start in range(WINDOW // 2, len(word) - WINDOW // 2, WINDOW // 2)
        ]
        windows = pa.array([window for _, window in extra_windows], pa.string())
        words = pa.concat_arrays([pc.utf8_slice_codeunits(words, 0, WINDOW), windows])
        token_indices = np.append(
            token_indices, np.array([token_idx for token_idx, _ in extra_windows], int)
        )
        order = np.argsort(token_indices, kind="stable")
        encoded = words.take(order).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        scores = np.where(
            distinct_words == "", _NO_WORD_MARGIN, self._scores(distinct_words)
        )[encoded.indices]
        offsets = np.searchsorted(token_indices[order], np.arange(len(tokens) + 1))
        return encoded.dictionary_decode(), Ragged(scores, offsets)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text on whitespace into at least one token, merging spaced-out letters."""
    text_bytes = Ragged.of(texts).closed_with(ord(" "))
    is_space = np.pad(text_bytes.values <= ord(" "), 1, constant_values=True)
    letter_positions = np.flatnonzero(
        ((text_bytes.values | 0x20) - ord("a") < 26) & is_space[:-2]
    )
    next_bytes = text_bytes.values[letter_positions + 1]
    letter_positions = letter_positions[
        ((next_bytes | 0x20) - ord("a") >= 26) & (next_bytes < 0x80)
    ]
    same_text = (
        np.diff(np.searchsorted(text_bytes.bounds, letter_positions, "right")) == 0
    )
    is_adjacent = (np.diff(letter_positions) == 2) & same_text
    four_letter_starts = np.flatnonzero(
        is_adjacent[:-2] & is_adjacent[1:-1] & is_adjacent[2:]
    )
    text_bytes.values[
        letter_positions[four_letter_starts[:, None] + np.arange(3)] + 1
    ] = ord("-")
    merged_texts = pc.ascii_trim_whitespace(text_bytes.to_binary().view(pa.string()))
    return pc.ascii_split_whitespace(merged_texts)


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+", "")


def _argmax_per_row(rows: Ragged) -> np.ndarray:
    """Return the flat index of the first maximum in each row. Rows must be non-empty."""
    row_max = np.maximum.reduceat(rows.values, rows.bounds[:-1])
    max_indices = np.flatnonzero(rows.values == np.repeat(row_max, rows.lengths))
    return max_indices[np.searchsorted(max_indices, rows.bounds[:-1])]
