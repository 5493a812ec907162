"""Encode texts with a `tokenizers` file, caching token ids per word."""

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_binary_array, to_byte_buffers

# Larger than the default chunk size, since each distinct word is looked up only once per chunk.
ENCODER_CHUNK_BYTES = 4 << 20

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48
# The letters of the Latin, Greek and Cyrillic alphabets.
_LETTERS = [*filter(str.isalpha, map(chr, [*range(0x180), *range(0x386, 0x460)]))]
_PUNCTUATION = ".,;:!?#$%&*"
# A fast path is enabled only if it matches the tokenizer's output on this text.
_PROBE_TEXT = (
    "It's the end.\nOf  a line, in 2024!! (é) \n\nNew York: x\ty;\nof the 1st ## ü ? "
    "JavaScript iPhone ÉTÉ Größe ΟΔΟΣ Москва"
)

_GRAPHIC, _LETTER, _BLANK, _MARK = 1, 2, 4, 8
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = _GRAPHIC
_BYTE_CLASSES[[code for code in range(128) if chr(code).isalpha()]] |= _LETTER
_BYTE_CLASSES[list(b" \n")] = _BLANK
_BYTE_CLASSES[list(_PUNCTUATION.encode())] |= _MARK


class TextEncoder:
    """Encode whole texts to the same ids as the tokenizer, without adding its special tokens.

    The tokenizer is loaded on the driver and broadcast. Each worker's copy has a bounded word
    cache that persists across tasks. Truncation and padding are disabled.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.id_count = max(tokenizer.get_vocab_size(), end_id + 1)
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        expected_ids = [*tokenizer.encode(probe, add_special_tokens=False).ids, end_id]
        for by_word, translation_table in [
            (True, _spelling(tokenizer)),
            (True, {}),
            (False, {}),
        ]:
            self._by_word = by_word
            self._spelling = translation_table
            if (
                self._encode(pa.array([probe]), tokenizer, {})[0].tolist()
                == expected_ids
            ):
                break
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `end_id` after each text, and per-text offsets."""
        return self._encode(texts, *self._shared.value)

    def _encode(
        self, texts: pa.Array, tokenizer: Tokenizer, cache: dict[bytes, bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffers(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._by_word
            else np.unique(offsets)
        )
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._look_up(words.dictionary, tokenizer, cache), pa.large_binary()
        )
        id_bytes, word_offsets = to_byte_buffers(encoded.take(words.indices))
        token_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)] // self.id_type.itemsize
        )
        token_ids = np.insert(
            id_bytes.view(self.id_type), token_offsets[1:], self.end_id
        )
        return token_ids, token_offsets + np.arange(len(token_offsets))

    def _look_up(
        self, distinct_words: pa.Array, tokenizer: Tokenizer, cache: dict[bytes, bytes]
    ) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(cache.get, words))
        miss_indices = [i for i, token_ids in enumerate(encoded) if token_ids is None]
        uncached_words = [words[i] for i in miss_indices]
        for i, word, token_ids in zip(
            miss_indices,
            uncached_words,
            self._ids(uncached_words, tokenizer),
            strict=True,
        ):
            encoded[i] = array(self.id_type.char, token_ids).tobytes()
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                cache[word] = encoded[i]
        # Evict the newest entries, since frequent words tend to be cached first.
        if len(cache) > _MAX_CACHED_WORDS:
            while len(cache) > 0.75 * _MAX_CACHED_WORDS:
                cache.popitem()
        return encoded

    def _ids(self, words: list[bytes], tokenizer: Tokenizer) -> Iterator[list[int]]:
        """Tokenize each word. Letter-only words go directly to the model at a third of the cost."""
        letters = "".join(map(chr, self._spelling)).replace(" ", "")
        fast_path_pattern = re.compile(f" ?[{letters}]+" if letters else "")
        model = tokenizer.model
        for word in map(bytes.decode, words):
            if fast_path_pattern.fullmatch(word):
                yield [
                    token.id for token in model.tokenize(word.translate(self._spelling))
                ]
            else:
                yield tokenizer.encode(word, add_special_tokens=False).ids


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter and the leading space to its normalized, pre-tokenized form."""

    def preprocess(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        if not tokenizer.pre_tokenizer:
            return [text]
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    letter_map = {
        ord(letter): pieces[0]
        for letter in _LETTERS
        if len(pieces := preprocess(letter)) == 1
    }
    return {**letter_map, ord(" "): "".join(preprocess(" a")).removesuffix("a")}


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find UTF-8 byte offsets that no token crosses, assuming tokens never span words or symbols.

    Boundaries fall at the start of whitespace, at punctuation after a letter, and at a letter
    after a single newline. None is added where the bytes don't identify the character class.
    """
    byte_classes = _BYTE_CLASSES.take(data)
    is_visible = (byte_classes & _GRAPHIC) > 0
    is_letter = (byte_classes & _LETTER) > 0
    # Two-byte characters from U+00C0 onward are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    interior = is_boundary[1:-1]
    interior |= is_visible[:-1] & ((byte_classes[1:] & _BLANK) > 0)
    interior |= is_boundary[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
    interior |= is_letter[:-1] & ((byte_classes[1:] & _MARK) > 0)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
