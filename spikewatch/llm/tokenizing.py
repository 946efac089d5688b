"""Encode texts as token ids using a ``tokenizers`` library tokenizer file."""

from __future__ import annotations

import os
import string
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spikewatch.llm.ragged import lengths_to_offsets, concat_ranges
from spikewatch.llm.words import Words, byte_mask

# Word cache size limit. Each cached word takes about 40 bytes.
REMEMBERED_WORDS = 1_500_000

_TEXTS_PER_CALL = 256

Encoded = tuple[np.ndarray, np.ndarray]


class TextEncoder:
    """Encodes each text as a whole, without adding special tokens. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        return _concat_encoded(
            *map(self._encode_each, batched(texts.to_pylist(), _TEXTS_PER_CALL))
        )

    def _encode_each(self, texts: tuple[str, ...]) -> Encoded:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.array(
            list(map(len, id_lists))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its token ids, which is several times faster.

    The output matches :class:`TextEncoder` for a BPE tokenizer that uses an end-of-word suffix,
    drops whitespace, and never merges a letter with a following comma or period.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._forget()

    def encode(self, texts: pa.Array) -> Encoded:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        words = Words.of(texts, also_cut=_find_punctuation_after_letters)
        dict_encoded = words.strings().dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary.cast(pa.large_string()))
        word_ids = dict_encoded.indices.to_numpy()
        starts = lengths_to_offsets(self._lengths)[cache_indices][word_ids]
        lengths = self._lengths[cache_indices][word_ids]
        return self._ids[concat_ranges(starts, lengths)], np.diff(
            lengths_to_offsets(lengths)[words.bounds]
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses first."""
        cache_indices = np.full(len(distinct_words), -1)
        positions = pc.index_in(self._words, distinct_words)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        is_alpha = pc.utf8_is_alpha(distinct_words).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._encode_line),
            (~is_alpha, self._encode_each),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            encoded_batches = map(
                encode,
                batched(distinct_words.take(misses).to_pylist(), _TEXTS_PER_CALL),
            )
            self._ids, self._lengths = _concat_encoded(
                (self._ids, self._lengths), *encoded_batches
            )
            self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        return cache_indices

    def _encode_line(self, words: tuple[str, ...]) -> Encoded:
        """Encode alphabetic words as one text, at half the cost, and split at end-of-word tokens."""
        ids, _ = self._encode_each((" ".join(words),))
        lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (
            (ids, lengths) if len(lengths) == len(words) else self._encode_each(words)
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        if not (suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None)):
            raise ValueError(
                "only a tokenizer that marks word ends can encode word by word"
            )
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    def _forget(self) -> None:
        self._words, (self._ids, self._lengths) = (
            pa.array([], pa.large_string()),
            _concat_encoded(),
        )


def _concat_encoded(*parts: Encoded) -> Encoded:
    ids, lengths = zip((np.empty(0, np.uint32), np.empty(0, np.int64)), *parts)
    return np.concatenate(ids), np.concatenate(lengths)


def _find_punctuation_after_letters(data: bytes) -> np.ndarray:
    is_letter = byte_mask(data, string.ascii_letters.encode())
    return np.flatnonzero(is_letter[:-1] & byte_mask(data, b",.")[1:]) + 1
