"""Token ids of texts through those of their distinct words."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickweave.llm.arrow import ranges

# Words whose tokens a worker remembers, some 150 bytes each.
CACHE_WORDS = 600_000
# Bytes of the longest word remembered. In scripts without spaces a word may be a whole text.
LONGEST_BYTES = 256


class WordTokens:
    """Encodes each distinct word once, as long as it is short and the cache has room.

    ``encode`` turns an array of words into the number of tokens of each and
    all their tokens, one after another.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], limit: int = CACHE_WORDS):
        self.encode, self.limit = encode, limit
        self.places: dict[str, int] = {}
        self.lengths, self.tokens = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and number of each word's tokens in the array returned last."""
        texts = words.to_numpy(zero_copy_only=False)
        at = np.fromiter(map(self.places.get, texts, repeat(-1)), np.int64, len(texts))
        new = np.flatnonzero(at < 0)
        long = pc.binary_length(words.take(pa.array(new))).to_numpy() > LONGEST_BYTES
        new, short = np.concatenate([new[~long], new[long]]), len(new) - int(long.sum())
        lengths, tokens = self.encode(words.take(pa.array(new)))
        all_lengths = np.concatenate([self.lengths, lengths.astype(np.int32)])
        all_tokens = np.concatenate([self.tokens, tokens.astype(np.int32)])
        at[new] = len(self.lengths) + np.arange(len(new))
        if len(self.places) + short <= self.limit:
            self.places.update(zip(texts[new[:short]], at[new[:short]].tolist()))
            kept = len(all_tokens) - int(lengths[short:].sum())
            self.lengths, self.tokens = all_lengths[:len(self.lengths) + short], all_tokens[:kept]
        starts = np.cumsum(all_lengths, dtype=np.int64) - all_lengths
        return starts[at], all_lengths[at].astype(np.int64), all_tokens

    def texts(self, bounds: np.ndarray, codes: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token bounds per text and all tokens, for texts given by codes of distinct words."""
        starts, lengths, tokens = self.distinct(words)
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        return ends[bounds], tokens[ranges(starts[codes], lengths[codes])]
