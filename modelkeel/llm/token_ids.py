"""Binary representation of token ids, and an encoder that tokenises each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from modelkeel.errors import SettingsError
from modelkeel.llm.arrays import binary_column, flat_bytes

# Token ids are stored in binary columns as little-endian uint32, the layout a training loader memory-maps.
TOKEN_ID_DTYPE = np.dtype("<u4")

ENCODING_BLOCK_BYTES = 4 << 20
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_CALL = 10_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


@dataclass
class WordwiseEncoder:
    """Encodes texts word by word, for tokenisers whose tokens never cross word boundaries.

    ``find_cuts`` returns the valid split positions in UTF-8 bytes, and ``encode_words`` returns the token
    ids of each word. ``cache`` is bounded in size and only affects speed, never results.
    """

    find_cuts: Callable[[np.ndarray], np.ndarray]
    encode_words: Callable[[list[str]], Iterable[bytes]]
    cache: dict[bytes, bytes]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets at which each text starts."""
        data, offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self.find_cuts(data)] = True
        # Ignore a split before a text's last byte: the first byte of the next text may have triggered it.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_column(data, word_offsets).dictionary_encode()
        distinct_ids = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flat_bytes(
            pa.array(distinct_ids, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        token_ids = list(map(self.cache.get, words))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            if len(self.cache) > MAX_CACHED_WORDS:
                # Common words are cached early, so evict the newest entries.
                for word in list(islice(reversed(self.cache), MAX_CACHED_WORDS // 4)):
                    del self.cache[word]
            encoded = self.encode_words(
                [words[index].decode(errors="replace") for index in indices]
            )
            for index, ids in zip(indices, encoded, strict=True):
                token_ids[index] = ids
                if len(words[index]) <= MAX_CACHED_WORD_BYTES:
                    self.cache[words[index]] = ids
        return token_ids
