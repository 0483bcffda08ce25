"""Backtracking encoder and a decoder for SentencePiece BPE models.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair, when merged
again from its characters, yields the same two pieces. The encoder therefore does not need to run
merges over the text. It greedily takes the longest piece compatible with the previous one and
backtracks when none fits. Only one valid sequence can end at a given position, so failed positions
are recorded in a bitset and never retried, which keeps the runtime linear in the text length.
"""

import math
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from chartsift.llm.batches import TOKEN_ID, Ragged, make_arrow_udf
from chartsift.llm.words import WordCache, encode_by_word

WORD_MARK = "\u2581"
_PAIR_CACHE_SIZE = 1 << 18


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_begin: bool = True,
    add_end: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Add an ``ids`` column matching sentencepiece's encoding of ``text``, without sampling.

    ``with_decoded`` also adds the output of ``decode_pieces`` in the same pass. Each row is encoded
    whole and independently, so there is no shuffle and duplicates are preserved. Null text is
    treated as empty and gets only the BOS and EOS ids. Existing output columns are overwritten.
    """
    encoder = PieceEncoder(Path(model_path).read_bytes())
    # Validate a copy so that the lookup tables it caches are not serialised to the workers.
    PieceEncoder(encoder.model).check_model()

    def encode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        ids = ids.opened_with(encoder.library.bos_id()) if add_begin else ids
        return (
            ids.closed_with(encoder.library.eos_id()) if add_end else ids
        ).to_binary()

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays(
            [ids, encoder.decode(ids)], ["ids", "decoded"]
        )

    if not with_decoded:
        return docs.withColumn(
            "ids", make_arrow_udf(docs.sparkSession, encode, "binary")("text")
        )
    result_struct = make_arrow_udf(
        docs.sparkSession, encode_and_decode, "ids binary, decoded string"
    )("text")
    flattened_cols = {"ids": col("ids.ids"), "decoded": col("ids.decoded")}
    return docs.withColumn("ids", result_struct).withColumns(flattened_cols)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``ids``. Null ids decode to an empty string."""
    decode = PieceEncoder(Path(model_path).read_bytes()).decode
    decoded_col = make_arrow_udf(encoded_df.sparkSession, decode, "string")("ids")
    return encoded_df.withColumn("decoded", decoded_col)


class BacktrackingSegmenter:
    """Splits text into the pieces BPE produces when merging by highest score, leftmost first.

    Every single character is a valid piece, whether or not it has a score.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._matcher = ahocorasick.Automaton()
        for piece in scores:
            if len(piece) > 1:
                self._matcher.add_word(piece[::-1], piece)
        self._matcher.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)

    def split(self, text: str) -> list[str]:
        longest = self._longest_matches(text)
        is_compatible = self._compatible
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces, position, piece = [""], 0, longest[0]
        while position < len(text):
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest[end]
                continue
            while len(piece) == 1:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
            piece = piece[:-1]
            while len(piece) > 1 and piece not in self._scores:
                piece = piece[:-1]
        return pieces[1:]

    def _longest_matches(self, text: str) -> list[str]:
        """Return the longest piece that starts at each position.

        The automaton reports match end positions, so both the pieces and the text are
        reversed.
        """
        longest = [*text[::-1]]
        for position, piece in (
            self._matcher.iter(text[::-1]) if len(self._matcher) else ()
        ):
            if len(piece) > len(longest[position]):
                longest[position] = piece
        return [*reversed(longest), ""]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` yields the same pieces. ``left`` may be empty."""
        get_score, no_merge = self._scores.get, -math.inf
        symbols = [*left, *right]
        pair_scores = [
            get_score(first + second, no_merge) for first, second in pairwise(symbols)
        ]
        while pair_scores and (best_score := max(pair_scores)) > no_merge:
            idx = pair_scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
            del pair_scores[idx]
            if idx > 0:
                pair_scores[idx - 1] = get_score(
                    symbols[idx - 1] + symbols[idx], no_merge
                )
            if idx < len(pair_scores):
                pair_scores[idx] = get_score(symbols[idx] + symbols[idx + 1], no_merge)
        return symbols == ([left, right] if left else [right])


class PieceEncoder:
    """Encoder for a serialised model, using sentencepiece's vocabulary, normaliser and decoder."""

    def __init__(self, model: bytes):
        self.model = model

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def encode(self, texts: pa.Array) -> Ragged:
        normalized = (self.library.normalize(text or "") for text in texts.to_pylist())
        text_bytes = Ragged.of(
            pa.array([t.replace(WORD_MARK, " ") for t in normalized], pa.string())
        )
        is_boundary = self._never_joined[_byte_pairs(text_bytes.values)]
        return encode_by_word(text_bytes, is_boundary, self._memo, TOKEN_ID)

    def decode(self, ids: pa.Array) -> pa.Array:
        texts = (
            self.library.decode(row.tolist()) or "" for row in Ragged.of(ids, TOKEN_ID)
        )
        return pa.array(texts, pa.string())

    def check_model(self) -> None:
        """Raise ``ValueError`` if the model is not plain BPE with byte fallback (e.g. unigram)."""
        sample_pieces = list(self._piece_ids)[:1000]
        sample_texts = ["".join(sample_pieces), " ".join(sample_pieces)]
        has_byte_fallback = all(map(self.library.is_byte, self._byte_ids))
        encoded = [ids.tolist() for ids in self.encode(pa.array(sample_texts))]
        if not has_byte_fallback or encoded != self.library.encode(
            sample_texts, num_threads=1
        ):
            raise ValueError(
                "the model must be BPE with byte fallback and no user-defined symbols"
            )

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        processor = self.library
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            k
            for k in range(len(processor))
            if not any(check(k) for check in special_checks)
        )
        return {
            processor.id_to_piece(k).replace(WORD_MARK, " "): k for k in regular_ids
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        return [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Mask of the byte pairs that span a character boundary and occur in no piece.

        No merge crosses such a boundary, so the words between them can be encoded independently.
        """
        is_boundary = np.arange(1 << 16) & 0xC0 != 0x80
        vocab_bytes = b"\xff".join(piece.encode() for piece in self._piece_ids)
        is_boundary[_byte_pairs(np.frombuffer(vocab_bytes, np.uint8))] = False
        return is_boundary

    @cached_property
    def _backtracker(self) -> BacktrackingSegmenter:
        return BacktrackingSegmenter(
            {p: self.library.get_score(k) for p, k in self._piece_ids.items()}
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        vocab = self._piece_ids
        split = self._backtracker.split
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            for piece in split(word):
                if piece in vocab:
                    ids.append(vocab[piece])
                else:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
            offsets.append(len(ids))
        return Ragged(np.array(ids, TOKEN_ID), np.array(offsets)).to_binary()


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Combine each byte with the preceding byte into a 16-bit integer."""
    return np.roll(data, 1).astype(np.uint16) << 8 | data
