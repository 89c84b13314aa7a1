"""Text feature extraction for the quality model: hashed words and structural statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from prepwright.llm.arrays import (
    to_list_array,
    run_start_mask,
    lengths_to_parent_indices,
    runs,
    sum_by_list,
)
from prepwright.llm.batches import numbers
from prepwright.llm.words import Words, ngram_hashes

WORD_BITS = 15
WORD_BUCKETS = 2**WORD_BITS
N_STATISTICS = 17
FEATURES_SCHEMA = "struct<words: array<smallint>, statistics: array<double>>"

# Character classes. All other bytes, including lowercase letters and non-ASCII bytes, count as plain letters.
CAPITALS = string.ascii_uppercase
DIGITS = string.digits
STOPS = ".?"
PAUSES = ",;:'\"()-"
SYMBOLS = "".join(char for char in string.punctuation if char not in STOPS + PAUSES)
CHAR_CLASSES = (CAPITALS, DIGITS, STOPS, PAUSES, SYMBOLS)
CHAR_CLASS_TABLE = bytes(
    sum(n for n, chars in enumerate(CHAR_CLASSES, 1) if chr(byte) in chars)
    for byte in range(256)
)
CAPITAL, DIGIT, STOP, PAUSE, SYMBOL = range(1, len(CHAR_CLASSES) + 1)

SHORT_WORD_BYTES = 3
HASH_BITS = 40


def text_features(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    text_idx = lengths_to_parent_indices(words.counts)
    hashes = words.hashes()
    word_keys, frequencies = _count_hashes_per_text(text_idx, hashes)
    buckets = word_keys >> (HASH_BITS - WORD_BITS)
    buckets = buckets[run_start_mask(buckets)]
    bucket_offsets = np.searchsorted(buckets, np.arange(len(texts) + 1) << WORD_BITS)
    statistics = np.column_stack(
        [
            *_layout(texts, words),
            *_repetition_ratios(words, text_idx, hashes, word_keys, frequencies),
        ]
    )
    return pa.StructArray.from_arrays(
        [
            to_list_array((buckets % WORD_BUCKETS).astype(np.int16), bucket_offsets),
            to_list_array(statistics.ravel(), np.arange(len(texts) + 1) * N_STATISTICS),
        ],
        ["words", "statistics"],
    )


def _count_hashes_per_text(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes, with the text index packed into the high bits, and their frequencies."""
    keys = np.sort(text_idx << HASH_BITS | (hashes >> (64 - HASH_BITS)).view(np.int64))
    starts, frequencies = runs(run_start_mask(keys))
    return keys[starts], frequencies


def _layout(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """Compute log-scaled length statistics, character class ratios and word shape ratios."""
    char_classes = np.frombuffer(words.data.translate(CHAR_CLASS_TABLE), np.uint8)
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(sum_by_list(lengths, words.bounds), 1)
    classified_idx = np.flatnonzero(char_classes != 0)
    class_ids = char_classes[classified_idx]
    text_offsets = np.searchsorted(classified_idx, words.text_starts)
    first = char_classes[words.starts]
    last = char_classes[words.ends - 1]
    shape_masks = (
        lengths <= SHORT_WORD_BYTES,
        first == CAPITAL,
        first == SYMBOL,
        last == STOP,
        last == SYMBOL,
    )
    return [
        np.log(n_words),
        np.log(n_bytes / n_words),
        np.log(n_words / (numbers(pc.count_substring(texts, "\n")) + 1)),
        *(
            sum_by_list(class_ids == class_id, text_offsets) / n_bytes
            for class_id in (CAPITAL, DIGIT, STOP, PAUSE, SYMBOL)
        ),
        *(sum_by_list(has_shape, words.bounds) / n_words for has_shape in shape_masks),
    ]


def _repetition_ratios(
    words: Words,
    text_idx: np.ndarray,
    hashes: np.ndarray,
    word_keys: np.ndarray,
    frequencies: np.ndarray,
) -> list[np.ndarray]:
    """Compute repetition ratios for all words, the most frequent word, consecutive words and trigrams."""
    n_texts = len(words.counts)
    trigrams = ngram_hashes(hashes, 3)
    max_frequencies = np.zeros(n_texts, np.int64)
    np.maximum.at(max_frequencies, word_keys >> HASH_BITS, frequencies)
    in_same_text = text_idx[: len(trigrams)] == text_idx[2:]
    trigram_keys, trigram_frequencies = _count_hashes_per_text(
        text_idx[2:][in_same_text], trigrams[in_same_text]
    )
    counts = (
        np.bincount(word_keys >> HASH_BITS, frequencies - 1, n_texts),
        np.maximum(max_frequencies - 1, 0),
        sum_by_list(~run_start_mask(hashes, text_idx), words.bounds),
        np.bincount(trigram_keys >> HASH_BITS, trigram_frequencies - 1, n_texts),
    )
    return [count / np.maximum(words.counts, 1) for count in counts]
