"""Word-level caching, so expensive work runs once per distinct word rather than per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartsift.llm.batches import Ragged

MAX_CACHE_BYTES = 24 << 20


class WordCache:
    """Memoizes a function that maps an array of words to an array of results.

    Above ``max_bytes``, the newest half is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: pa.RecordBatch | None = None

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        cache = self._answers(words[:0]) if self._known is None else self._known
        dict_indices = (
            pc.index_in(cache["word"], encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cache) + np.arange(len(misses))
        cache = pa.concat_batches(
            [cache, self._answers(encoded.dictionary.take(misses))]
        )
        results = cache["result"].take(cache_indices).take(encoded.indices)
        while len(cache) and cache.nbytes > self._max_bytes:
            cache = cache[: len(cache) // 2]
        self._known = cache
        return results

    def _answers(self, words: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"word": words, "result": self._compute(words)})


def split_into_words(
    texts: Ragged, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each flagged byte; return the words and each text's offsets into them."""
    is_boundary = np.append(split_mask, True)
    is_boundary[texts.bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = Ragged(texts.values, word_offsets).to_binary().view(pa.string())
    return words, np.searchsorted(word_offsets, texts.bounds)


def encode_by_word(
    texts: Ragged, split_mask: np.ndarray, word_encoder: WordCache, dtype: np.dtype
) -> Ragged:
    """Encode each text by concatenating the token IDs of its words."""
    words, text_offsets = split_into_words(texts, split_mask)
    token_ids = Ragged.of(word_encoder(words), dtype)
    return Ragged(token_ids.values, token_ids.bounds[text_offsets])
