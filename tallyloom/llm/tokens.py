"""Encode whole texts as token ids using a Hugging Face `tokenizers` file."""

import json
import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tallyloom.llm.arrays import lengths_to_offsets
from tallyloom.llm.texts import (
    WordCache,
    iter_bounded_slices,
    byte_lengths,
    flatten_to_bytes,
    split_at,
)

# Every character classified as whitespace in any Unicode version.
_WHITE_SPACE = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\N{MONGOLIAN VOWEL SEPARATOR}",
]

# This separator cannot occur inside a word, since texts are split at a space before a digit.
_BETWEEN_WORDS = " 0 1 2"

# Maximum word length for tiktoken, whose running time is quadratic in the length of a word.
_SHORT_WORD_BYTES = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    For a plain byte-level BPE, texts are first split at guaranteed pre-tokenization boundaries.
    Each distinct word is then encoded once with tiktoken, which applies the same merges several
    times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = _build_tiktoken_encoding(json.loads(tokenizer_json))
        self._by_word = WordCache(self._encode_words) if self._merger else None
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._word_begins = _SafeSplitPoints([token.content for token in added_tokens])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if self._by_word:
            content, offsets = flatten_to_bytes(texts)
            words, text_bounds = split_at(
                content, offsets, self._word_begins(content, offsets)
            )
            ids = self._by_word(words)
        else:
            ids = self._encode(texts)
            text_bounds = slice(None)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_bounds]

    def _encode(self, texts: pa.Array) -> pa.Array:
        ids = []
        for batch_slice in iter_bounded_slices(byte_lengths(texts), 1 << 16):
            batch = texts[batch_slice].to_pylist()
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            ids += [encoding.ids for encoding in encoded]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return pa.LargeListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), "<u4")
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        may_be_special = pc.match_substring(words, "<").to_numpy(zero_copy_only=False)
        fallback = may_be_special | (byte_lengths(words) > _SHORT_WORD_BYTES)
        joined = _BETWEEN_WORDS.join([*words.filter(~fallback).to_pylist(), ""])
        ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        separator_indices = np.flatnonzero(ids == self._merger.max_token_value)
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        fast_ids = pa.LargeListArray.from_arrays(
            offsets, np.delete(ids, separator_indices)
        )
        indices = (
            np.where(
                fallback, len(fast_ids) + np.cumsum(fallback), np.cumsum(~fallback)
            )
            - 1
        )
        return pa.concat_arrays([fast_ids, self._encode(words.filter(fallback))]).take(
            indices
        )


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to tiktoken; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"]
            or token["rstrip"]
            or not re.fullmatch(r"<\S+>", token["content"])
            for token in config["added_tokens"]
        )
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None

    # Byte-level vocabularies represent non-printable bytes as code points starting at 256.
    non_printable = [
        value for value in range(256) if value == 32 or not chr(value).isprintable()
    ]
    byte_decoder = dict(enumerate(non_printable, 256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merge_ids)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "words",
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens={_BETWEEN_WORDS: len(ranks)},
    )


class _SafeSplitPoints:
    """Flags bytes before which a byte-level BPE always splits, regardless of Unicode version.

    Splits occur at the start of whitespace, before a space followed by an ASCII letter or digit,
    and where a run of ASCII letters or digits is followed by another class of ASCII character.
    """

    def __init__(self, added_tokens: list[str]):
        is_letter, is_digit, self._blank = (
            np.array([predicate(bytes([value])) for value in range(256)])
            for predicate in (bytes.isalpha, bytes.isdigit, bytes.isspace)
        )
        self._alphanumeric = is_letter | is_digit
        # Lookup table indexed by the bytes before and after a position.
        self._run_ends = (is_letter[:, None] & ~is_letter) | (
            is_digit[:, None] & ~is_digit
        )
        self._run_ends[:, 0x80:] = False
        for pair in chain.from_iterable(
            pairwise(token.encode()) for token in added_tokens
        ):
            self._run_ends[pair] = False
        # Lookup table indexed by the three bytes before a position, nearest first.
        self._follows_blank = np.zeros((256, 256, 256), bool)
        for char in _WHITE_SPACE:
            self._follows_blank[tuple(reversed(char.encode()))] = True

    def __call__(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pairs = np.roll(content, 1).astype(np.uint16) << 8 | content
        split_mask = self._run_ends.reshape(-1)[pairs]
        whitespace = np.flatnonzero(self._blank[content])
        after, *before = (
            content.take(whitespace + step, mode="clip") for step in (1, -1, -2, -3)
        )
        is_prefix_space = (content[whitespace] == ord(" ")) & self._alphanumeric[after]
        split_mask[whitespace] = is_prefix_space | ~self._follows_blank[tuple(before)]
        # Never split before the last byte of a text: its lookahead belongs to the next text.
        split_mask[offsets[offsets > 0] - 1] = False
        return split_mask
