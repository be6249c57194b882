"""Batch tokenization with a per-task cache, so that each distinct word is encoded only once."""

from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wattshed.llm.arrays import WordSpans, lengths_to_offsets, concat_ranges

# The cache is cleared when it exceeds either the word or the token id limit. Its hash table has two slots per word.
CACHE_WORDS = 1 << 21
CACHE_IDS = 12 << 20

_WORDS_PER_CHUNK = 1 << 15
_WORDS_PER_CALL = 2048
_PROBE_TEXT = " It's  a\ttest:\n\ne\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x 12 34 . . ΟΔΟΣ 漢 字\r\n"


class WordEncoder:
    """Produces the same token ids as `Tokenizer.encode` without special tokens.

    A tokenizer that discards whitespace encodes each word independently of its context, and words repeat so
    often that a cache keyed by a 64-bit hash cuts encoding time by about 90%. Other tokenizers bypass the cache
    and encode each text whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._keys = np.zeros(2 * (CACHE_WORDS + _WORDS_PER_CHUNK), np.uint64)
        self._spans = np.zeros((len(self._keys), 2), np.int32)
        self._ids, self._cached = array("I"), 0
        self._by_word = self._encode_words(_PROBE_TEXT.split())[0] == self._encode_text(
            _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if not self._by_word:
            encoded = pa.array(
                map(self._encode_text, texts.to_pylist()), pa.large_list(pa.uint32())
            )
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        words = WordSpans(texts)
        ids = [np.empty(0, np.uint32)]
        token_counts = [np.empty(0, np.int32)]
        hashes = np.maximum(words.hashes(), 1)
        for chunk_start in range(0, len(hashes), _WORDS_PER_CHUNK):
            slots, misses = self._claim_slots(
                hashes[chunk_start : chunk_start + _WORDS_PER_CHUNK]
            )
            for start in range(0, len(misses), _WORDS_PER_CALL):
                miss_batch = misses[start : start + _WORDS_PER_CALL]
                self._store(slots[miss_batch], words.spelled(chunk_start + miss_batch))
            starts, lengths = self._spans.take(slots, axis=0).T
            ids.append(
                np.frombuffer(self._ids, np.uint32)[concat_ranges(starts, lengths)]
            )
            token_counts.append(lengths)
        return (
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(token_counts))[words.offsets],
        )

    def _claim_slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or allocate each word's slot by linear probing. Return the slots and one index per distinct cache miss."""
        if self._cached > CACHE_WORDS or len(self._ids) > CACHE_IDS:
            self._keys[:], self._ids, self._cached = 0, array("I"), 0
        slots = (hashes % len(self._keys)).view(np.int64)
        misses = [np.empty(0, np.int64)]
        pending = np.flatnonzero(self._keys[slots] != hashes)
        while len(pending):
            insertable = pending[self._keys[slots[pending]] == 0]
            misses.append(
                insertable[np.unique(slots[insertable], return_index=True)[1]]
            )
            self._keys[slots[misses[-1]]] = hashes[misses[-1]]
            pending = pending[self._keys[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return slots, np.concatenate(misses)

    def _store(self, slots: np.ndarray, words: list[str]) -> None:
        ids, offsets = self._encode_words(words)
        self._spans[slots] = np.column_stack(
            [len(self._ids) + offsets[:-1], np.diff(offsets)]
        )
        self._ids.extend(ids)
        self._cached += len(words)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
