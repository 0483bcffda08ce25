"""Detect and redact secrets using regex patterns and a conditional random field (CRF).

The patterns detect well-known formats, and their spans are always kept. The CRF assigns each token
a BIO (begin, inside, outside) tag and adds the spans that the patterns do not cover. Span offsets
are in code points, and the end is exclusive.
"""

import random
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from chartsift.llm.batches import Ragged, make_arrow_udf, slice_batches
from chartsift.llm.crf import OUTSIDE, ChainModel
from chartsift.llm.secret_examples import generate_hard_negative, generate_secret
from chartsift.llm.secret_tokens import FEATURE_BITS, FEATURES_PER_TOKEN, TokenChain
from chartsift.sources.workspace import checkpoint_dataframe

# Maps each kind to (prefix regex, secret regex, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        12,
    ),
    "access": ("", r"AKIA[A-Z0-9]+", 18),
    "hex": ("", r"[0-9a-f]{16,}", 16),
}
TAGGED = "tagged"
KINDS = *PATTERNS, TAGGED
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
WINDOW_TOKENS = 16

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
# Sample one in this many plain-prose windows for training.
_NEGATIVE_DOWNSAMPLE_FACTOR = 16


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Scans whole texts row by row, without a shuffle. All rows and other columns are preserved."""

    model: ChainModel

    def scan(self, docs: DataFrame, with_lead: bool = False) -> DataFrame:
        """Add or replace ``spans`` with the secrets in ``text``, sorted by start and then kind.

        Spans of different kinds may overlap. Null or empty text has no spans. ``with_lead`` makes
        the span of an assignment start at its keyword instead of at the assigned value.
        """

        def find_spans(texts: pa.Array) -> pa.Array:
            return pa.array(self.find(texts, with_lead), _SPANS_ARROW_TYPE)

        return docs.withColumn(
            "spans", make_arrow_udf(docs.sparkSession, find_spans, SPANS_TYPE)("text")
        )

    def redact(self, docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Replace secrets in ``text`` with a placeholder, merging overlaps. Nulls stay null."""

        def redact_text(text: str | None, spans: list[Span]) -> str | None:
            boundaries = [
                0,
                *(offset for interval in _merge_spans(spans) for offset in interval),
                None,
            ]
            clean_slices = map(slice, boundaries[::2], boundaries[1::2])
            return (
                placeholder.join(text[part] for part in clean_slices) if spans else text
            )

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(redact_text, texts.to_pylist(), self.find(texts)), pa.string()
            )

        redacted_col = make_arrow_udf(docs.sparkSession, redact_batch, "string")("text")
        return docs.withColumn("text", redacted_col)

    def find(self, texts: pa.Array, with_lead: bool = False) -> list[list[Span]]:
        """Return the secret spans detected in each text."""
        spans_by_text = find_pattern_spans(texts, with_lead)
        chain = TokenChain(texts)
        tags = self.model.decode(chain.emissions(self.model.weights))
        for text_idx, start, end in chain.spans_of(tags):
            spans_by_text[text_idx].append(Span(TAGGED, start, end))
        return [list(_sort_and_deduplicate_spans(spans)) for spans in spans_by_text]


def train_scanner(examples: DataFrame, max_windows: int = 6_000) -> SecretScanner:
    """Train on ``text`` and ground-truth ``spans``, treating nulls in either column as empty.

    Spark splits the texts into token windows and extracts their features. The CRF is fitted on at
    most ``max_windows`` distinct windows. With no examples, it adds nothing to the regex matches.
    """
    windows = (
        examples.select("text", "spans")
        .mapInArrow(_sample_training_windows, "features binary, tags binary")
        .distinct()
        .orderBy(xxhash64("features", "tags"))
        .limit(max_windows)
        .toArrow()
    )
    features = Ragged.of(windows["features"].combine_chunks(), np.int32).values
    tags = Ragged.of(windows["tags"].combine_chunks()).values.reshape(-1, WINDOW_TOKENS)
    features = features.reshape(*tags.shape, FEATURES_PER_TOKEN)
    return SecretScanner(ChainModel.fit(features, tags, 1 << FEATURE_BITS))


def build_weakly_labelled_examples(docs: DataFrame, max_docs: int = 1_500) -> DataFrame:
    """Build training examples from an unlabelled corpus.

    Samples up to ``max_docs`` distinct texts and labels them with the regex patterns. Each text is
    emitted once unchanged and once augmented with a synthetic secret and a hard negative. A small
    corpus gets several augmented variants per text.
    """
    texts = docs.select("text", xxhash64("text").alias("key")).dropna()
    sample_keys = texts.select("key").distinct().orderBy("key").limit(max_docs)
    sample_df = checkpoint_dataframe(
        texts.join(broadcast(sample_keys), "key", "left_semi").distinct()
    )
    n_variants = max_docs // max(sample_df.count(), 1)

    def augment_and_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            originals = batch["text"].to_pylist()
            rows = [(text, []) for text in originals]
            rows += [
                _inject_synthetic_secret(text, n_variants, k)
                for text in originals
                for k in range(n_variants)
            ]
            all_texts = pa.array([text for text, _ in rows], pa.string())
            spans = [
                injected + matched
                for (_, injected), matched in zip(rows, find_pattern_spans(all_texts))
            ]
            yield pa.record_batch(
                {"text": all_texts, "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    return sample_df.mapInArrow(augment_and_label, f"text string, spans {SPANS_TYPE}")


def find_pattern_spans(texts: pa.Array, with_lead: bool = False) -> list[list[Span]]:
    """Return the leftmost non-overlapping matches of each pattern in each text.

    Secrets below the minimum length are skipped. A span covers only the secret, or the full match
    if ``with_lead`` is set.
    """
    spans_by_text = [[] for _ in range(len(texts))]
    for kind, (prefix_regex, secret_regex, min_length) in PATTERNS.items():
        pattern = re.compile(f"{prefix_regex}({secret_regex})", re.ASCII)
        # Arrow's regex matcher is much faster but returns no offsets, so it is only a prefilter.
        candidate_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.pattern)
        )
        for text_idx, text in zip(
            candidate_indices.to_pylist(), texts.take(candidate_indices).to_pylist()
        ):
            matches = (
                match for match in pattern.finditer(text) if len(match[1]) >= min_length
            )
            spans_by_text[text_idx] += (
                Span(kind, *match.span(0 if with_lead else 1)) for match in matches
            )
    return spans_by_text


def _sort_and_deduplicate_spans(spans: list[Span]) -> Iterator[Span]:
    """Sort the spans and drop CRF spans that are contained in a regex span."""
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind))):
        if span.kind != TAGGED or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _merge_spans(spans: Iterable[Span]) -> list[list[int]]:
    merged = []
    for start, end in sorted(span[1:] for span in spans):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _inject_synthetic_secret(
    text: str, n_chunks: int, chunk_idx: int
) -> tuple[str, list[Span]]:
    """Insert a secret and a hard negative between words in one of the text's equal-sized chunks."""
    chunk = text[
        len(text) * chunk_idx // n_chunks : len(text) * (chunk_idx + 1) // n_chunks
    ]
    rng = random.Random(f"{chunk_idx} {chunk}")
    words = chunk.split(" ")
    words.insert(rng.randint(0, len(words)), generate_hard_negative(rng))
    insert_idx, (prefix, secret, suffix) = rng.randint(0, len(words)), generate_secret(
        rng
    )
    head = " ".join([*words[:insert_idx], prefix])
    tail = " ".join([suffix, *words[insert_idx:]])
    return head + secret + tail, [Span(TAGGED, len(head), len(head) + len(secret))]


def _sample_training_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield all windows containing a secret or an unusual token, plus a sample of the rest."""
    for batch in slice_batches(batches, "text"):
        chain = TokenChain(batch["text"])
        intervals = [
            (text_idx, *interval)
            for text_idx, spans in enumerate(batch["spans"].to_pylist())
            for interval in _merge_spans(
                Span(TAGGED, span["start"], span["end"]) for span in spans or ()
            )
        ]
        tags = chain.tags_of(*np.array(intervals, int).reshape(-1, 3).T)
        windows = chain.windows(WINDOW_TOKENS)
        features = [window.tobytes() for window in chain.features(windows)]
        is_sampled = np.array(
            [
                zlib.crc32(window) % _NEGATIVE_DOWNSAMPLE_FACTOR == 0
                for window in features
            ]
        )
        keep_mask = is_sampled | (chain.is_unusual() | (tags != OUTSIDE))[windows].any(
            axis=1
        )
        columns = {
            "features": features,
            "tags": [window.tobytes() for window in tags[windows]],
        }
        yield pa.record_batch(columns).filter(keep_mask)
