"""Convert batches of texts to token ids with a ``tokenizers`` file, deduplicating words before encoding."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from prepwright.llm.arrays import to_list_array, lengths_to_offsets
from prepwright.llm.batches import numbers, iter_slices
from prepwright.llm.words import Words

# A simple word is Latin letters plus at most one trailing punctuation mark, which becomes a separate piece.
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
TRAILING_PUNCTUATION = ".,;:!?"
PROBE_TEXT = f"It's  A test,\tof 12 élan: Straße!\r\n(x) {' '.join(f'a{letter}b.' for letter in LATIN_LETTERS)}"
PIECES_PER_CALL = 256


class TokenEncoder:
    """Produces the same ids as ``tokenizers`` does for each full text, without BOS, EOS or padding tokens.

    If the tokenizer drops whitespace and uses an end-of-word suffix, each distinct word is encoded once
    and the ids are concatenated per text. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of uint32 token ids for each text. ``texts`` must not contain nulls."""
        return (
            _encode_by_word(texts, self._encode_words)
            if self._goes_by_word
            else self._encode_whole(texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_word(self) -> bool:
        tokenizer = self._tokenizer
        probe = pa.array([PROBE_TEXT])
        has_preprocessors = (
            tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None
        )
        if not has_preprocessors or not getattr(
            tokenizer.model, "end_of_word_suffix", None
        ):
            return False
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if any(
            set(token) <= {*LATIN_LETTERS, *TRAILING_PUNCTUATION}
            or token.split() != [token]
            for token in added_tokens
        ):
            return False
        return _encode_by_word(probe, self._encode_words) == self._encode_whole(probe)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            rows["text"].to_pylist()
            for rows in iter_slices([pa.table({"text": texts})])
        )
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        id_lists = (
            pa.array([encoding.ids for encoding in batch], pa.list_(pa.uint32()))
            for batch in encodings
        )
        return pa.chunked_array(id_lists, pa.list_(pa.uint32())).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, using a symbol lookup table for simple words to skip normalisation and pre-tokenization."""
        letters = "".join(
            letter for letter in map(chr, self._symbols) if letter.isalpha()
        )
        is_simple = numbers(
            pc.match_substring_regex(
                words, rf"^[{letters}]+[{TRAILING_PUNCTUATION}]?\z"
            )
        )
        translated = [
            word.translate(self._symbols) for word in numbers(words.filter(is_simple))
        ]
        simple_ids = _encode_by_word(
            pa.array(translated, pa.string()), self._encode_pieces
        )
        all_ids = pa.concat_arrays(
            [self._encode_whole(words.filter(~is_simple)), simple_ids]
        )
        return all_ids.take(np.argsort(np.argsort(is_simple, kind="stable")))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        tokenizer, is_piece_end = self._bare_model
        lines = (
            [" ".join(batch)] for batch in batched(numbers(pieces), PIECES_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                tokenizer.encode_batch_fast(line)[0].ids for line in lines
            ),
            np.uint32,
        )
        return to_list_array(ids, np.append(0, np.flatnonzero(is_piece_end[ids]) + 1))

    @cached_property
    def _symbols(self) -> dict[int, str]:
        def pre_tokenize(text: str) -> list[str]:
            normalised = self._tokenizer.normalizer.normalize_str(text)
            return [
                piece
                for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalised
                )
            ]

        letters = {
            char: "".join(pre_tokenize(char))
            for char in LATIN_LETTERS
            if len(pre_tokenize(f"a{char}a")) == 1
        }
        return str.maketrans(
            letters
            | {
                mark: " ".join(["", *pre_tokenize(mark)])
                for mark in TRAILING_PUNCTUATION
            }
        )

    @cached_property
    def _bare_model(self) -> tuple[Tokenizer, np.ndarray]:
        """A tokenizer with only the model and whitespace splitting, and a mask of the ids that end a piece."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        is_piece_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_piece_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return tokenizer, is_piece_end


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Apply ``encode`` to the distinct words, then concatenate the word ids for each text."""
    if not len(texts):
        return pa.array([], pa.list_(pa.uint32()))
    word_batches = (
        Words.of(rows["text"]) for rows in iter_slices([pa.table({"text": texts})])
    )
    word_arrays, word_counts = zip(
        *((batch.spellings(), batch.counts) for batch in word_batches)
    )
    dict_encoded = pa.concat_arrays(word_arrays).dictionary_encode()
    word_ids = encode(dict_encoded.dictionary.view(pa.string())).take(
        dict_encoded.indices
    )
    return to_list_array(
        word_ids.values,
        numbers(word_ids.offsets)[lengths_to_offsets(np.concatenate(word_counts))],
    )
