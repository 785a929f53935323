"""Splits a batch of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feeproof.llm.arrays import parent_indices


class Words:
    """Dictionary-encoded words from a batch of non-null texts, split on ASCII whitespace.

    `vocabulary` holds the distinct words. For each word occurrence, in order, `codes` holds its vocabulary index and
    `owners` the index of its source text. `lengths` holds the word count of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = parent_indices(token_lists.value_lengths().to_numpy())[is_word]
        self.lengths = np.bincount(self.owners, minlength=len(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)
