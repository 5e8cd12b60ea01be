"""Tokenizer loading and fast batch encoding."""

import os
import string
from collections.abc import Iterator
from itertools import batched, chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from facetide.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256

# Words the pre-tokenizer regex never splits in any Unicode version: Latin, Greek or Cyrillic letters only.
_PLAIN_WORD = r"\A ?[^\PL\x{500}-\x{10FFFF}]+\z"

# Byte-level vocabularies map these non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)

# Byte classes. The last covers bytes that may start a special token or an uncommon whitespace character.
_OTHER, _LETTER, _PUNCTUATION, _SPACE, _LINE_BREAK, _DOUBTFUL = range(6)
_CLASS_MEMBERS = {
    _LETTER: string.ascii_letters.encode(),
    _PUNCTUATION: b".,;:!?",
    _SPACE: b" ",
    _LINE_BREAK: b"\t\n\v\f\r",
    _DOUBTFUL: b"<\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3\xef",
}
_CLASS_OF_BYTE = bytes(
    next((k for k, members in _CLASS_MEMBERS.items() if b in members), _OTHER)
    for b in range(256)
)


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file's contents, so the file only needs to exist on the driver."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with padding, truncation and post-processing disabled.

    Parallelism is off by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.post_processor = None
    return tokenizer


class Encoder:
    """Batch encoder that produces the same ids as its tokenizer, without adding special tokens.

    Byte-level tokenizers split text into words before applying merges, so a word's ids do not depend on its context.
    Each distinct word is therefore encoded once and cached. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._token_lengths = (
            _token_lengths(tokenizer)
            if _encodes_words_independently(tokenizer)
            else None
        )
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning the concatenated token ids and the offsets that delimit each text."""
        if self._token_lengths is None:
            return self.encode_with_offsets(texts)[:2]
        data, text_bounds = flatten_bytes(texts)
        word_bounds = _find_word_boundaries(data, text_bounds)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_bounds, text_bounds)
        ].astype(np.int64)

    def encode_with_offsets(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``encode``, but also return each token's start and end byte offsets in the concatenated texts."""
        if self._token_lengths is not None:
            ids, text_bounds = self.encode(texts)
            token_bounds = lengths_to_offsets(self._token_lengths[ids])
            return (
                ids,
                text_bounds,
                np.column_stack([token_bounds[:-1], token_bounds[1:]]),
            )
        strings = texts.cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch(strings, add_special_tokens=False)
        token_counts = [len(encoding) for encoding in encodings]
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        offsets = np.array(
            [span for encoding in encodings for span in encoding.offsets], np.int64
        ).reshape(-1, 2)
        offsets += np.repeat(
            lengths_to_offsets([len(text) for text in strings])[:-1], token_counts
        )[:, None]
        is_char_start = np.append(flatten_bytes(texts)[0] >> 6 != 0b10, True)
        return (
            ids,
            lengths_to_offsets(token_counts),
            np.flatnonzero(is_char_start)[offsets],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._words) + np.arange(is_cache_miss.sum())
        new_words = words.filter(is_cache_miss)
        word_ids = pa.concat_arrays([self._word_ids, self._encode_words(new_words)])
        if self._words.nbytes + self._word_ids.nbytes < _CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, skipping pre-tokenization for plain words.

        The tokens cover each word exactly, so word boundaries can be recovered from token lengths.
        """
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        plain_tokens = map(
            self._tokenizer.model.tokenize,
            _to_byte_level_strings(words.filter(is_plain)),
        )
        fallback_ids = (
            self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for batch in batched(
                words.filter(~is_plain).cast(pa.string()).to_pylist(), _WORDS_PER_CALL
            )
        )
        ids = np.fromiter(
            chain(
                map(attrgetter("id"), chain.from_iterable(plain_tokens)), *fallback_ids
            ),
            np.uint32,
        )
        order = np.argsort(~is_plain, kind="stable")
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_lengths[ids]),
            flatten_bytes(words.take(order))[1],
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids).take(
            np.argsort(order)
        )


def _to_byte_level_strings(words: pa.Array) -> Iterator[str]:
    byte_to_char = np.arange(256, dtype="<u2")
    byte_to_char[list(_NON_PRINTABLE_BYTES)] = 256 + np.arange(
        len(_NON_PRINTABLE_BYTES)
    )
    data, bounds = flatten_bytes(words)
    mapped_text = byte_to_char[data].tobytes().decode("utf-16-le")
    return (mapped_text[start:end] for start, end in pairwise(bounds.tolist()))


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus the offsets where the byte-level pre-tokenizer is guaranteed to split.

    It splits before the last whitespace character preceding a word, after that character unless it is a space, and
    between a letter and punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = True
    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    precedes_word = (next_class < _SPACE) & ~is_boundary[1:-1]
    is_last_break = (current_class == _LINE_BREAK) & precedes_word
    is_boundary[:-2] |= is_last_break | ((current_class == _SPACE) & precedes_word)
    is_boundary[1:-1] |= is_last_break | (
        (current_class == _LETTER) & (next_class == _PUNCTUATION)
    )
    return np.flatnonzero(is_boundary)


def _is_never_split(token: AddedToken) -> bool:
    """Check that no word boundary falls inside a special token or its leading whitespace."""
    boundaries = _find_word_boundaries(
        *flatten_bytes(pa.array([f"_ {token.content}_"]))
    )
    return len(boundaries) == 2 and not token.lstrip and not token.rstrip


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(model, "continuing_subword_prefix", None)
        and not getattr(model, "end_of_word_suffix", None)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(map(_is_never_split, tokenizer.get_added_tokens_decoder().values()))
    )


def _token_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. Byte-level vocabularies use one character per byte."""
    lengths = {
        token_id: len(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    lengths |= {
        i: len(token.content.encode())
        for i, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)
