"""Token ids from a ``tokenizer.json``, exactly as the tokenizers library gives them."""

import os
from functools import cached_property
from itertools import batched, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chartsift.llm.batches import TOKEN_ID, Ragged, lengths_to_offsets
from chartsift.llm.words import WordCache, split_into_words, encode_by_word

_WORDS_PER_CALL = 512
_PROBE_TEXT = "".join(map("".join, product("aSé1'.,!/ \n\u00a0", repeat=3)))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts without adding special tokens, appending ``end_id`` to each if given.

    The library spends most of its time re-encoding repeated words. To avoid this, texts are split
    at pre-tokenizer boundaries and only uncached words are encoded. Tokenizers that do not split
    at those boundaries receive whole texts. Null text is treated as empty.
    """

    def __init__(self, path: str, end_id: int | None = None):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        tokenizer = Tokenizer.from_str(self._definition)
        self.added_tokens = [
            t.content for t in tokenizer.get_added_tokens_decoder().values()
        ]
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self.dtype = (
            np.dtype("<u2") if max(self.n_ids - 1, end_id or 0) < 1 << 16 else TOKEN_ID
        )
        self.cuts_words = _supports_word_splitting(tokenizer)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids, as 16-bit integers if all possible ids fit, else 32-bit."""
        content = Ragged.of(texts)
        split_mask = _find_word_starts(content) & self.cuts_words
        ids = encode_by_word(content, split_mask, self._memo, self.dtype)
        return ids if self.end_id is None else ids.closed_with(self.end_id)

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, lengths = [], []
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return Ragged(
            np.array(ids, self.dtype), lengths_to_offsets(lengths)
        ).to_binary()


def _find_word_starts(texts: Ragged) -> np.ndarray:
    """Flag spaces before a word, newlines after a word, and periods or commas after a letter."""
    padded = np.pad(texts.values, 1)
    prev_byte = padded[:-2]
    curr_byte = padded[1:-1]
    next_byte = padded[2:]
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    precedes_word = (
        (next_byte > 0x20)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    precedes_word[texts.bounds[texts.bounds > 0] - 1] = False
    follows_letter = (prev_byte | 0x20) - ord("a") < 26
    return (
        (curr_byte == ord(" ")) & precedes_word
        | (curr_byte == ord("\n")) & (prev_byte > 0x20) & (prev_byte < 0x7F)
        | ((curr_byte == ord(".")) | (curr_byte == ord(","))) & follows_letter
    )


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check whether splitting at ``_find_word_starts`` leaves pre-tokenization unchanged."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
        for token in added_tokens
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    probe = Ragged.of(pa.array([_PROBE_TEXT]))
    words, _ = split_into_words(probe, _find_word_starts(probe))
    return pre_tokenize(_PROBE_TEXT) == [
        piece for word in words.to_pylist() for piece in pre_tokenize(word)
    ]
