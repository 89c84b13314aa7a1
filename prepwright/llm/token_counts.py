"""Compute the exact BPE token count of every prefix of a text in a single pass.

Removing the last token from a BPE encoding leaves the encoding of the preceding bytes
(Berglund and van der Merwe, 2023). It is therefore enough to find the last token of each prefix:
``count[i] = count[i - length of the last token] + 1``. With these counts stored alongside the text,
Spark expressions can truncate it or check token budgets without re-encoding it.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable
from itertools import accumulate, takewhile
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prepwright.llm.arrays import to_list_array, lengths_to_offsets
from prepwright.llm.batches import numbers, apply_text_udf
from prepwright.llm.frames import sanitise_text
from prepwright.llm.words import Words

# A task's word and merge caches are each cleared when they reach this size. This does not affect results.
MAX_CACHE_ENTRIES = 340_000
SLICE_BYTES = 2**22
# Code points below the first combining mark. Each is normalised independently of its neighbours.
SIMPLE_CHARACTERS = [chr(code) for code in range(0x300)]


def with_prefix_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``prefix_tokens``, whose n-th element is the token count of the first n characters of ``text``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file for a BPE model that drops whitespace. No BOS or
    EOS tokens are added, and a special token in the text counts as one token. If normalisation changes
    a word's length, a prefix that ends inside a grapheme cluster (such as a letter with combining
    accents or an emoji sequence) gets the count for the whole cluster.
    Null and empty texts get an empty array. Rows are independent, and other columns pass through.
    """
    counter = PrefixCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    prefix_counts = apply_text_udf(
        counter.tables, "array<int>", sanitise_text(), slice_bytes=SLICE_BYTES
    )
    return docs.withColumn("prefix_tokens", prefix_counts)


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, read from ``prefix_tokens``."""
    index = F.least(F.lit(n_chars), F.size("prefix_tokens")).cast("int") - 1
    return F.coalesce(F.get("prefix_tokens", index), F.lit(0)).cast("bigint")


def total_tokens() -> Column:
    return tokens_in_prefix(F.size("prefix_tokens"))


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    Adding a character can lower the count, so the search cannot stop at the first prefix to reach the budget.
    """
    lengths = F.transform(
        "prefix_tokens", lambda count, index: F.when(count <= budget, index + 1)
    )
    return F.coalesce(F.array_max(lengths), F.lit(0))


def truncated_to(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens."""
    return F.left(sanitise_text(), max_prefix_length(budget))


class MemoCache[Key, Value](dict[Key, Value]):
    """A size-bounded cache that computes each value on first lookup."""

    def __init__(self, compute: Callable[[Key], Value]):
        self._compute = compute

    def __missing__(self, key: Key) -> Value:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class BpeMerges:
    """A BPE merge list. Token ids are assigned in creation order: base symbols first, then merges by rank."""

    def __init__(self, model: dict):
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        suffix = model.get("end_of_word_suffix") or ""
        symbols = [token for token in model["vocab"] if len(token) == 1]
        tokens = [
            *dict.fromkeys(symbols + [symbol + suffix for symbol in symbols]),
            *map("".join, pairs),
        ]
        token_ids = {token: index for index, token in enumerate(tokens)}
        merges = {
            (token_ids[left], token_ids[right]): token_ids[left + right]
            for left, right in pairs
        }
        if len(token_ids) < len(tokens) or any(
            max(pair) > merged_id for pair, merged_id in merges.items()
        ):
            raise ValueError("Every token must come from one merge of earlier tokens")
        self._right_part = {
            merged_id: right for (_, right), merged_id in merges.items()
        }
        self._merges_after: dict[int, list[tuple[int, int]]] = {}
        for (left, right), merged_id in merges.items():
            self._merges_after.setdefault(left, []).append((right, merged_id))
        self._lengths = [len(token.removesuffix(suffix)) for token in tokens]
        self._symbols = {
            symbol: (token_ids[symbol], token_ids[symbol + suffix])
            for symbol in symbols
        }
        self._joins = MemoCache(self._joins_after)

    def counts(self, piece: str) -> list[int]:
        """Return the token count of each prefix of ``piece`` as a complete word, starting with the empty prefix.

        Each new symbol is merged leftwards as far as possible, once as word-final and once as word-internal.
        """
        symbols = self._symbols
        lengths = self._lengths
        merge_cache = self._joins
        merges_at = [{}]
        inner_counts = [0]
        final_counts = [0]
        for index, symbol in enumerate(piece):
            (inner_id, final_id), start, end = symbols[symbol], index, index + 1
            while final_id := merges_at[start].get(final_id):
                start = end - lengths[final_id]
            final_counts.append(inner_counts[start] + 1)
            start = index
            while merged_id := merges_at[start].get(inner_id):
                inner_id = merged_id
                start = end - lengths[merged_id]
            merges_at.append(merge_cache[inner_id])
            inner_counts.append(inner_counts[start] + 1)
        return final_counts

    def _joins_after(self, left: int | None) -> dict[int, int]:
        """Map each following token to its earliest applicable merge with ``left`` or a suffix token of ``left``."""
        boundary_merges, parent_id = {}, len(self._lengths)
        while left is not None:
            boundary_merges.update(
                takewhile(
                    lambda merge: merge[1] < parent_id, self._merges_after.get(left, ())
                )
            )
            left, parent_id = self._right_part.get(left), left
        return boundary_merges


class PrefixCounter:
    """Computes prefix token counts. Tokens never span whitespace, so results are cached per distinct word."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        model = config["model"]
        is_plain_bpe = model["type"] == "BPE" and not (
            model.get("continuing_subword_prefix") or model.get("ignore_merges")
        )
        if (
            not is_plain_bpe
            or tokenizer.normalizer is None
            or tokenizer.encode(" \n", add_special_tokens=False).ids
        ):
            raise ValueError(
                "The tokenizer must be a byte-level BPE model that normalises text and drops white space"
            )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._merges = BpeMerges(model)
        self._pieces = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        normalised_forms = {
            ord(char): self._normalizer.normalize_str(char)
            for char in SIMPLE_CHARACTERS
        }
        self._forms = {
            code: form
            for code, form in normalised_forms.items()
            if len(form) == 1 and form not in " '"
        }
        self._symbols_of = {
            ord(form): self._splitter.pre_tokenize_str(form)[0][0]
            for form in self._forms.values()
        }
        simple_chars = re.escape(
            "".join(
                map(
                    chr,
                    self._forms.keys() - {ord(token[0]) for token in special_tokens},
                )
            )
        )
        self._simple_word = re.compile(f"[{simple_chars}]+")
        self._steps = MemoCache(self._steps_of_word)

    def tables(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        dict_encoded = words.spellings().dictionary_encode()
        word_deltas = list(
            map(
                self._steps.__getitem__,
                numbers(dict_encoded.dictionary.view(pa.string())),
            )
        )
        delta_buffer = (
            pa.array(word_deltas, pa.large_binary())
            .take(dict_encoded.indices)
            .buffers()[2]
        )
        data = np.delete(
            np.frombuffer(words.data, np.uint8)[: words.text_starts[-1]],
            words.text_starts - 1,
        )
        in_word = data[data & 0xC0 != 0x80] != ord(" ")
        totals = np.zeros(len(in_word) + 1, np.int32)
        totals[1:][in_word] = np.frombuffer(
            delta_buffer, np.int32, np.count_nonzero(in_word)
        )
        np.cumsum(totals, out=totals)
        n_chars = numbers(pc.utf8_length(texts))
        offsets = lengths_to_offsets(n_chars)
        return to_list_array(
            totals[1:] - np.repeat(totals[offsets[:-1]], n_chars), offsets
        )

    def _steps_of_word(self, word: str) -> bytes:
        """Return the token count delta for each character of a word, as packed integers."""
        if self._simple_word.fullmatch(word):
            pieces = self._pieces.findall(word.translate(self._forms))
            if pieces == [word]:
                return self._steps_of_piece(word)
            return b"".join([self._steps[piece] for piece in pieces])
        counts = [0]
        for match in self._specials.finditer(word):
            counts += self._ordinary_counts(
                word[len(counts) - 1 : match.end() - 1], counts[-1]
            )
            counts.append(counts[match.start()] + 1)
        counts += self._ordinary_counts(word[len(counts) - 1 :], counts[-1])
        return _pack_deltas(counts)

    def _steps_of_piece(self, piece: str) -> bytes:
        counts = self._merges.counts(piece.translate(self._symbols_of))
        if not piece.isascii():
            counts = [
                counts[n_bytes]
                for n_bytes in accumulate(map(len, map(str.encode, piece)), initial=0)
            ]
        return _pack_deltas(counts)

    def _ordinary_counts(self, word: str, base_count: int) -> list[int]:
        """Return the running token count after each character of a word that has no special tokens."""
        normalised = self._normalizer.normalize_str(word)
        counts_by_byte = self._counts_by_byte(normalised, base_count)
        if word.isascii():
            return counts_by_byte[1:]
        is_aligned = (
            len(normalised) == len(word)
            and unicodedata.is_normalized("NFC", word)
            and " " not in normalised
        )
        if is_aligned:
            segments, normalised_forms = word, normalised
        else:
            segments = regex.findall(r"\s+|\X", word)
            normalised_forms = map(self._normalizer.normalize_str, segments)
        counts, n_bytes = [], 0
        for segment, form in zip(segments, normalised_forms):
            n_bytes = min(n_bytes + len(form.encode()), len(counts_by_byte) - 1)
            counts += [counts_by_byte[n_bytes]] * len(segment)
        counts[-1] = counts_by_byte[-1]
        return counts

    def _counts_by_byte(self, normalised: str, base_count: int) -> list[int]:
        """Return the running token count after 0, 1, 2, ... bytes of normalised text."""
        counts = []
        for part in normalised.split(" "):
            counts.append(base_count)
            for piece, _ in self._splitter.pre_tokenize_str(part):
                piece_counts = self._merges.counts(piece)[1:]
                if (
                    piece[0] == "'"
                    and len(piece) == 3
                    and piece[1:].isascii()
                    and piece[1:].isalpha()
                ):
                    # When truncated, a contraction such as 're splits into the apostrophe and a letter.
                    piece_counts[1] = 2
                counts += [base_count + count for count in piece_counts]
                base_count = counts[-1]
        return counts


def _pack_deltas(counts: list[int]) -> bytes:
    return array("i", [*map(sub, counts[1:], counts)]).tobytes()
