"""Encodes texts as token ids using a pretrained tokenizer from the `tokenizers` library."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feeproof.llm.arrays import to_binary_array, get_byte_buffers, lengths_to_offsets
from feeproof.llm.words import Words

# Per-worker cache limits on entry count and word length; a full cache takes about 150 MB.
CACHED_WORDS = 2**20
CACHED_WORD_CHARS = 32
# Limit the batch size: the library holds far more than the token ids in memory for each string in a call.
STRINGS_PER_CALL = 256

# Normalizers that treat each word independently of its context, and pre-tokenizers that drop whitespace.
LOWERCASE = {"type": "Lowercase"}
WORD_LOCAL_STEPS = (
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "StripAccents")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    LOWERCASE,
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# These pre-tokenizers also split at full stops and commas.
SPACE_DROPPING_STEPS = (
    *({"type": name} for name in ("Whitespace", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


class Encoder:
    """Encodes texts with a tokenizer loaded from a JSON file, without truncating or adding special tokens.

    If the tokenizer drops whitespace, a text's token ids are the concatenated ids of its words. Each distinct word is
    then encoded once and cached, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        self.by_word = _drops_white_space(config)
        self._ignores_case = LOWERCASE in _normalizers(config)
        suffix = config["model"].get("end_of_word_suffix")
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self._ends_word[
            [
                idx
                for token, idx in tokenizer.get_vocab().items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        # Workers reuse their copy of a broadcast value, so cache entries persist across tasks.
        self._cache = spark.sparkContext.broadcast({})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the flattened token ids and the offsets that delimit each text."""
        # Each task has a single core, so the library's threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self.by_word:
            data, offsets = get_byte_buffers(
                pa.array(self._each(texts.to_pylist()), pa.large_binary())
            )
            return data.view("<u4"), offsets // 4
        words = Words(_separate_punctuation(texts))
        data, offsets = get_byte_buffers(
            self._remembered(words.vocabulary).take(words.codes)
        )
        return data.view("<u4"), offsets[lengths_to_offsets(words.lengths)] // 4

    def _remembered(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding only cache misses."""
        is_alpha = pc.utf8_is_alpha(vocabulary)
        if self._ignores_case:
            vocabulary = pc.if_else(is_alpha, pc.ascii_lower(vocabulary), vocabulary)
        cache = self._cache.value
        words = vocabulary.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(cache.get, words)), pa.large_binary())

        is_missing, is_alpha = (
            mask.to_numpy(zero_copy_only=False)
            for mask in (cached_ids.is_null(), is_alpha)
        )
        alpha_misses = np.flatnonzero(is_missing & is_alpha)
        other_misses = np.flatnonzero(is_missing & ~is_alpha)
        new_ids = [
            *self._together(words[alpha_misses].tolist()),
            *self._each(words[other_misses].tolist()),
        ]
        misses = np.concatenate([alpha_misses, other_misses])
        cacheable = (
            entry
            for entry in zip(words[misses], new_ids)
            if len(entry[0]) <= CACHED_WORD_CHARS
        )
        cache.update(islice(cacheable, CACHED_WORDS - len(cache)))
        # Clear a full cache if most lookups miss, since it was populated from a different kind of text.
        if len(cache) == CACHED_WORDS and 2 * len(misses) > len(words):
            cache.clear()

        indices = np.arange(len(words))
        indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays(
            [cached_ids, pa.array(new_ids, pa.large_binary())]
        ).take(indices)

    def _each(self, strings: Sequence[str]) -> list[bytes]:
        encode = self._tokenizer.value.encode_batch_fast
        encodings = (
            encoding
            for batch in _batch_strings(strings)
            for encoding in encode(batch, add_special_tokens=False)
        )
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _together(self, words: Sequence[str]) -> list[bytes]:
        """Encode alphabetic words in space-joined batches for speed, if end-of-word tokens mark their boundaries."""
        if not self._ends_word.any():
            return self._each(words)
        encoded = []
        for batch in _batch_strings(words):
            (ids,) = self._each([" ".join(batch)])
            ends = (
                4 * np.flatnonzero(self._ends_word[np.frombuffer(ids, "<u4")]) + 4
            ).tolist()
            encoded += (
                [ids[start:end] for start, end in zip([0, *ends], ends)]
                if len(ends) == len(batch)
                else self._each(batch)
            )
        return encoded


def _batch_strings(strings: Sequence[str]) -> list[Sequence[str]]:
    return [
        strings[start : start + STRINGS_PER_CALL]
        for start in range(0, len(strings), STRINGS_PER_CALL)
    ]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a-z and a following full stop or comma to reduce the number of distinct words."""
    data, offsets = get_byte_buffers(texts)
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    return to_binary_array(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    ).view(pa.string())


def _normalizers(config: dict) -> list[dict]:
    normalizer = config["normalizer"]
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _drops_white_space(config: dict) -> bool:
    """Return whether every step of the tokenizer allows words to be encoded independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        all(step in WORD_LOCAL_STEPS for step in _normalizers(config))
        and next(iter(pre_tokenizer.get("pretokenizers", [pre_tokenizer])), None)
        in SPACE_DROPPING_STEPS
        and not any(
            token.isalpha() or any(char.isspace() or char in ".," for char in token)
            for token in added_tokens
        )
        and not config["model"].get("dropout")
    )
