"""Format conversations as token sequences with a loss mask, working directly on token IDs.

Texts and markers are never concatenated before tokenization. Each text is encoded separately and
markers are inserted as reserved IDs above the tokenizer's vocabulary, so text cannot inject a marker
and no token crosses a mask boundary. A rendered conversation looks like this::

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello?[/INST][ANSWER]Hello.</s>[ROLE]tool[TEXT]42[/ROLE]

To keep the rendered form unambiguous too, control strings in a text are escaped with a backslash
after their first character, in addition to any already there. The text is otherwise unchanged.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, greatest, lit
from pyspark.sql.pandas.types import from_arrow_schema

from chartsift.llm.batches import (
    SLICE_BYTES,
    TOKEN_ID,
    WorkerCached,
    Ragged,
    lengths_to_offsets,
    slice_batches,
)
from chartsift.llm.tokenizing import TextEncoder

BEGIN, NAME_END = "<s>", "[TEXT]"
TARGET_ROLE = "assistant"
# Opening and closing turn markers for each role.
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    TARGET_ROLE: ("[ANSWER]", "</s>"),
}
OTHER_ROLE_MARKERS = "[ROLE]", "[/ROLE]"
MARKERS = BEGIN, *sum(ROLE_MARKERS.values(), ()), *OTHER_ROLE_MARKERS, NAME_END
TURNS_PER_PART = 256

_POSITION_FIELDS = [
    ("conv_id", pa.int64()),
    ("part", pa.int64()),
    ("first_turn", pa.int64()),
]
_SEQUENCE_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("ids", pa.binary()), ("loss_mask", pa.binary())]
)
_TEXT_FIELDS = [
    (name, pa.string()) for name in ("role", "text", "loss_text", "formatted")
]
_TURN_SCHEMA = pa.schema(
    [*_POSITION_FIELDS[:2], ("turn_no", pa.int64()), *_TEXT_FIELDS]
)

# Token IDs and whether they contribute to the loss.
Segment = tuple[np.ndarray, bool]


class ChatTemplate:
    """Marker IDs and escaping rules for a tokenizer, which must decode losslessly.

    The loss mask selects assistant text and, with ``learn_stop``, each assistant closing marker.
    """

    def __init__(self, tokenizer_path: str, learn_stop: bool = False):
        self.encoder = TextEncoder(tokenizer_path)
        self.learn_stop = learn_stop
        self.reserved_ids = {
            marker: self.encoder.n_ids + i for i, marker in enumerate(MARKERS)
        }
        control_tokens = [
            *MARKERS,
            *(token for token in self.encoder.added_tokens if len(token) > 1),
        ]
        pattern_parts = [
            (re.escape(token[0]), re.escape(token[1:])) for token in control_tokens
        ]
        self._unescaped = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in pattern_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in pattern_parts)
        )

    def escape(self, text: str) -> str:
        return self._unescaped.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][:-1], text)

    def segments(self, roles: list[str], texts: list[str]) -> Iterator[list[Segment]]:
        """Yield the encoded segments of each turn."""
        for role, role_ids, text_ids in zip(
            roles, self._encode(roles), self._encode(texts)
        ):
            opening, closing = map(
                self._marker, ROLE_MARKERS.get(role, OTHER_ROLE_MARKERS)
            )
            header = (
                [opening]
                if role in ROLE_MARKERS
                else [opening, role_ids, self._marker(NAME_END)]
            )
            is_target = role == TARGET_ROLE
            tail = (text_ids, is_target), (closing, is_target and self.learn_stop)
            yield [*((ids, False) for ids in header), *tail]

    def assemble(self, segments: list[Segment]) -> tuple[np.ndarray, np.ndarray]:
        """Build token IDs and a loss mask, using prefix sums of the lengths as mask boundaries."""
        segment_ids, loss_flags = zip((self._marker(BEGIN), False), *segments)
        offsets = lengths_to_offsets([len(ids) for ids in segment_ids])
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        np.add.at(mask_deltas, offsets, np.diff([0, *loss_flags, 0]))
        return np.concatenate(segment_ids, dtype=TOKEN_ID), np.cumsum(
            mask_deltas[:-1], dtype=np.int8
        )

    def parse(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> Iterator[tuple[str, str, str, str]]:
        """Yield ``(role, text, loss_text, formatted)`` for each turn in a sequence."""
        role_by_marker = {closing: role for role, (_, closing) in ROLE_MARKERS.items()}
        marker_positions = np.flatnonzero(ids >= self.encoder.n_ids).tolist()
        role_name = body = loss_text = rendered = ""
        for start, end in pairwise([*marker_positions, len(ids)]):
            marker = MARKERS[ids[start] - self.encoder.n_ids]
            rendered += marker
            if marker == NAME_END:
                role_name = self.unescape(body)
            elif marker in role_by_marker or marker == OTHER_ROLE_MARKERS[1]:
                yield role_by_marker.get(marker, role_name), self.unescape(
                    body
                ), loss_text, rendered
                loss_text = rendered = ""
            body_ids = ids[start + 1 : end]
            is_target = mask[start + 1 : end] > 0
            body = self.encoder.decode(body_ids)
            loss_text += self.unescape(
                body if is_target.all() else self.encoder.decode(body_ids[is_target])
            )
            rendered += body

    def _marker(self, marker: str) -> np.ndarray:
        return np.array([self.reserved_ids[marker]], TOKEN_ID)

    def _encode(self, texts: list[str]) -> Ragged:
        return self.encoder.encode(pa.array(map(self.escape, texts), pa.string()))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    part_turns: int = TURNS_PER_PART,
    row_tokens: int = 1 << 20,
) -> DataFrame:
    """Encode ``conv_id``, ``turn``, ``role``, ``text`` rows as binary ``ids`` and ``loss_mask``.

    A typical conversation produces one row. Long conversations are distributed across tasks, with
    one ``part`` per ``part_turns`` turn numbers, and a row that reaches ``row_tokens`` ends after
    the current turn. Row order is defined by ``part`` and ``first_turn``, the row's turn offset
    within its part. The rows of each part are emitted contiguously and in that order.

    Every input row is a turn, including duplicates. Turns are sorted by number, nulls first, then
    by role and text. A null role or text is treated as empty, and all rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    parts_df = turns_df.select(
        col("conv_id").cast("bigint"),
        floor(greatest("turn", lit(0)) / part_turns).alias("part"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    build_batches = partial(
        _build_sequence_batches,
        WorkerCached(turns_df.sparkSession, template),
        row_tokens,
    )
    sorted_df = parts_df.repartition("conv_id", "part").sortWithinPartitions(
        *parts_df.columns
    )
    return sorted_df.mapInArrow(build_batches, from_arrow_schema(_SEQUENCE_SCHEMA))


def decode_turns(sequences_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode formatted conversations into turns, with order defined by ``part`` and ``turn_no``.

    Besides ``role`` and ``text``, each turn has ``loss_text``, the text selected by the loss mask,
    and ``formatted``, its portion of the rendered conversation.
    """
    decode_batches = partial(
        _decode_turn_batches, WorkerCached(sequences_df.sparkSession, template)
    )
    return sequences_df.select(*_SEQUENCE_SCHEMA.names).mapInArrow(
        decode_batches, from_arrow_schema(_TURN_SCHEMA)
    )


def _build_sequence_batches(
    shared: WorkerCached, row_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for part_key, turns in groupby(_encode_turns(shared, batches), itemgetter(0)):
        for first_turn, segments in _chunk_turns(
            (turn for _, turn in turns), row_tokens
        ):
            ids, mask = shared.get().assemble(segments)
            rows.append((*part_key, first_turn, ids.tobytes(), mask.tobytes()))
            n_bytes += ids.nbytes
            if n_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*rows)), _SEQUENCE_SCHEMA)
                rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _SEQUENCE_SCHEMA)


def _encode_turns(
    shared: WorkerCached, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[tuple, list[Segment]]]:
    for batch in map(pa.RecordBatch.to_pydict, slice_batches(batches, "text")):
        part_keys = zip(batch["conv_id"], batch["part"])
        yield from zip(part_keys, shared.get().segments(batch["role"], batch["text"]))


def _chunk_turns(
    turns: Iterator[list[Segment]], row_tokens: int
) -> Iterator[tuple[int, list[Segment]]]:
    first_turn, segments, n_tokens = 0, [], 0
    for n_turns, turn in enumerate(turns, start=1):
        segments += turn
        n_tokens += sum(len(ids) for ids, _ in turn)
        if n_tokens >= row_tokens:
            yield first_turn, segments
            first_turn, segments, n_tokens = n_turns, [], 0
    if segments:
        yield first_turn, segments


def _decode_turn_batches(
    shared: WorkerCached, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        positions = zip(*(batch[name].to_pylist() for name, _ in _POSITION_FIELDS))
        sequences = zip(
            Ragged.of(batch["ids"], TOKEN_ID), Ragged.of(batch["loss_mask"])
        )
        rows = [
            (conv_id, part, turn_no, *turn)
            for (conv_id, part, first_turn), sequence in zip(positions, sequences)
            for turn_no, turn in enumerate(shared.get().parse(*sequence), first_turn)
        ]
        yield pa.record_batch(list(zip(*rows)), _TURN_SCHEMA)
