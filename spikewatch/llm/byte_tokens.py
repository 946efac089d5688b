"""Tokenizers whose tokens decode to the exact bytes of a text, and a per-word token cache."""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spikewatch.llm import ragged
from spikewatch.llm.words import byte_mask

# Size limit for the cached words. Their token ids take about three times as much memory.
REMEMBERED_BYTES = 2**24

_OFFSET_BYTES = 8
_LINE_BYTES = 2048
_LINES_PER_CALL = 32
_PIECE_SPACE = "▁"
# Characters a tokenizer might treat as whitespace, and the bytes that never end one of them.
_BLANKS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u180e",
    _PIECE_SPACE,
]
_SOLID_ENDS = bytes(sorted(set(range(256)) - {blank.encode()[-1] for blank in _BLANKS}))
_SPACE_AFTER_WORD = re.compile(b"[%s] " % re.escape(_SOLID_ENDS))


class Tokens(NamedTuple):
    """The concatenated token ids of several strings, and the token count of each string."""

    ids: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> Tokens:
        """Return the tokens of the strings at ``indices``."""
        starts = ragged.lengths_to_offsets(self.counts)[indices]
        counts = self.counts[indices]
        return Tokens(self.ids[ragged.concat_ranges(starts, counts)], counts)


class ByteTokenizer(ABC):
    """A tokenizer whose file is read once and lazily loaded by each process that uses it."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_bytes()

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode texts that start with a space, treating special-token strings as plain text."""

    @property
    @abstractmethod
    def spellings(self) -> list[bytes]:
        """The bytes of each token, indexed by token id."""

    @cached_property
    def widths(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return np.array(list(map(len, self.spellings)))

    @cached_property
    def keeps_words_apart(self) -> bool:
        """Whether no token spans the boundary between a word and the following space."""
        return not any(map(_SPACE_AFTER_WORD.search, self.spellings))

    def spells(self, ids: list[int], text: bytes) -> bool:
        """Return whether ``ids`` decode to exactly ``text``."""
        return b"".join(map(self.spellings.__getitem__, ids)) == text


class ByteLevelTokenizer(ByteTokenizer):
    """A byte-level BPE tokenizer backed by the ``tokenizers`` library."""

    def encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    @cached_property
    def spellings(self) -> list[bytes]:
        # Visible Latin-1 characters map to themselves; other bytes map to code points from U+0100.
        remapped = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped, 256))
        vocab = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [
            (token or "").translate(byte_decoder).encode("latin-1", "replace")
            for token in vocab
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class PieceTokenizer(ByteTokenizer):
    """A SentencePiece tokenizer. The model adds the leading space to a text itself."""

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._model.encode(text[1:]) for text in texts]

    @cached_property
    def spellings(self) -> list[bytes]:
        return list(map(self._spelling, range(self._model.get_piece_size())))

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_PIECE_SPACE, " ").encode()

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)


def load_tokenizer(path: str) -> ByteTokenizer:
    """Load a byte-level BPE tokenizer from a ``.json`` file, or otherwise a SentencePiece model."""
    return ByteLevelTokenizer(path) if path.endswith(".json") else PieceTokenizer(path)


class WordTokenCache:
    """Encodes each distinct word once with all ``tokenizers`` and caches its token ids.

    A word runs from a leading space up to the next space that follows a non-whitespace character.
    If any tokenizer has tokens that span such a boundary, each text is treated as a single word.
    """

    def __init__(self, tokenizers: Sequence[ByteTokenizer]) -> None:
        self.tokenizers = tokenizers
        self._words = pa.array([], pa.large_binary())
        self._tokens = [_concat_tokens()] * len(tokenizers)
        self._reused = np.zeros(0, bool)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prefix each text with a space and split it. Return the words and the count per text."""
        prefixed = [b" " + text for text in texts.cast(pa.large_binary()).to_pylist()]
        data = b"".join(prefixed)
        offsets = ragged.lengths_to_offsets(list(map(len, prefixed)))
        is_boundary = np.zeros(len(data) + 1, bool)
        if all(tokenizer.keeps_words_apart for tokenizer in self.tokenizers):
            is_boundary[1:-1] = (
                byte_mask(data, _SOLID_ENDS)[:-1] & byte_mask(data, b" ")[1:]
            )
            # Don't split off a trailing space: a tokenizer that adds its own would see empty text.
            is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        return words, np.diff(np.searchsorted(word_offsets, offsets))

    def tokens(self, distinct_words: pa.Array) -> list[Tokens]:
        """Return each tokenizer's ids. A word that fails to round-trip in any of them gets none."""
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget_unused()
        cache_indices = np.full(len(distinct_words), -1)
        positions = pc.index_in(self._words, distinct_words)
        hits = pc.indices_nonzero(positions.is_valid()).to_numpy()
        cache_indices[positions.drop_null().to_numpy()], self._reused[hits] = hits, True

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses], new_words = len(self._words) + np.arange(
            len(misses)
        ), distinct_words.take(misses)
        self._tokens = list(
            map(_concat_tokens, self._tokens, self._learn(new_words.to_pylist()))
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._reused = np.concatenate([self._reused, np.zeros(len(misses), bool)])
        return [tokens.take(cache_indices) for tokens in self._tokens]

    def _forget_unused(self) -> None:
        reused = np.flatnonzero(self._reused)
        sizes = pc.binary_length(self._words).to_numpy()[reused] + _OFFSET_BYTES
        retained = reused[np.cumsum(sizes) <= REMEMBERED_BYTES // 2]
        self._words, self._reused = self._words.take(retained), np.zeros(
            len(retained), bool
        )
        self._tokens = [tokens.take(retained) for tokens in self._tokens]

    def _learn(self, words: list[bytes]) -> list[Tokens]:
        """Join words into lines for cheaper encoding, then split the ids at word boundaries."""
        sizes = np.array(list(map(len, words)), np.int64)
        # Trailing whitespace could merge with the next word, so such a word ends its line.
        ends_line = ~byte_mask(bytes(word[-1] for word in words), _SOLID_ENDS)
        line_indices = (
            np.cumsum(sizes) // _LINE_BYTES + np.cumsum(ends_line) - ends_line
        )
        pending = [
            range(start, start + size)
            for start, size in zip(*ragged.runs(line_indices))
        ]
        valid_lines = []
        while pending:
            lines, pending = pending[:_LINES_PER_CALL], pending[_LINES_PER_CALL:]
            texts = [b"".join(words[line.start : line.stop]) for line in lines]
            strings = [text.decode() for text in texts]
            encoded = (tokenizer.encode(strings) for tokenizer in self.tokenizers)
            for line, text, *ids in zip(lines, texts, *encoded):
                if all(
                    t.spells(token_ids, text)
                    for t, token_ids in zip(self.tokenizers, ids)
                ):
                    valid_lines.append(
                        (
                            line.start,
                            [np.array(token_ids, np.int32) for token_ids in ids],
                        )
                    )
                elif len(line) > 1:
                    pending += [
                        range(word_index, word_index + 1) for word_index in line
                    ]
                else:
                    sizes[line.start] = 0
        valid_lines.sort(key=lambda line: line[0])
        results = []
        for i, tokenizer in enumerate(self.tokenizers):
            ids = np.concatenate(
                [_concat_tokens().ids, *(line_ids[i] for _, line_ids in valid_lines)]
            )
            token_offsets = ragged.lengths_to_offsets(tokenizer.widths[ids])
            counts = np.diff(
                np.searchsorted(token_offsets, ragged.lengths_to_offsets(sizes))
            )
            results.append(Tokens(ids, counts.astype(np.int32)))
        return results


def _concat_tokens(*parts: Tokens) -> Tokens:
    empty = Tokens(np.empty(0, np.int32), np.empty(0, np.int32))
    return Tokens(*map(np.concatenate, zip(empty, *parts)))
