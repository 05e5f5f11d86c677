"""Encode text as token ids using a `tokenizers` vocabulary."""

import json
import re
import string
from collections.abc import Sequence
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Normalizer and pre-tokenizer steps of tokenizers that lowercase the text and encode each word independently.
WORDWISE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if c in string.whitespace
        else (
            _LETTER
            if c in string.ascii_letters
            else _MARK if c in string.punctuation else _OTHER
        )
    )
    for c in map(chr, range(256))
)
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Lowest UTF-8 lead byte of any combining character.
_FIRST_COMBINING_BYTE = 0xCC
_KEY_BYTES = 16
# Masks for both halves of a cache key, indexed by word length. They pad with 0xFF, which never occurs in UTF-8.
_KEY_PADDING = (
    (255 * (np.arange(_KEY_BYTES) >= np.arange(_KEY_BYTES + 1)[:, None]))
    .astype(np.uint8)
    .view("<i8")
    .T
)
_HASH_FACTORS = (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)


class TextEncoder:
    """Encodes texts without truncation or padding. Special tokens in the input are treated as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 `texts` and the token count of each text."""
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return _flatten([encoding.ids for encoding in encodings])


class WordwiseEncoder(TextEncoder):
    """Caches token ids per word. Matches `TextEncoder` exactly for tokenizers that use `WORDWISE_STEPS`.

    Memory use is bounded. Each hash table slot stores one word and the location of its ids in a
    shared pool. Both are reset when the pool fills up.
    """

    def __init__(self, definition: str, slot_bits: int = 22, pool_size: int = 1 << 23):
        super().__init__(definition)
        self._model = self._tokenizer.model
        self._slot_bits = slot_bits
        self._table = np.full((1 << slot_bits, 3), -1, np.int64)
        self._pool = np.empty(pool_size, np.uint32)
        self._pool_used = 0
        normalize = self._tokenizer.normalizer.normalize_str
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            n: split(normalize(chr(n)))[0][0]
            for n in range(256)
            if _LATIN_WORD.match(chr(n))
        }

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data, starts, ends = _split_words(b" ".join([b"", *texts, b" " * _KEY_BYTES]))
        if self._pool_used > self._pool.size * 0.9:
            self._table.fill(-1)
            self._pool_used = 0
        lengths = ends - starts
        int64_view = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
        key_low = int64_view[starts] | _KEY_PADDING[0].take(lengths, mode="clip")
        key_high = int64_view[8:][starts] | _KEY_PADDING[1].take(lengths, mode="clip")
        hashes = key_low * _HASH_FACTORS[0] + key_high
        slots = ((hashes ^ (hashes >> 32)) * _HASH_FACTORS[1]) >> (64 - self._slot_bits)
        cached_low, cached_high, spans = self._table.take(slots, axis=0).T
        misses = np.flatnonzero(
            (cached_low != key_low) | (cached_high != key_high) | (lengths > _KEY_BYTES)
        )
        spans[misses] = self._add_words(
            [data[a:b] for a, b in zip(starts[misses].tolist(), ends[misses].tolist())]
        )
        misses = misses[lengths[misses] <= _KEY_BYTES]
        misses = misses[np.unique(slots[misses], return_index=True)[1]]
        self._table[slots[misses]] = np.stack(
            [key_low[misses], key_high[misses], spans[misses]], axis=1
        )

        counts = spans & 0xFFFFFFFF
        offsets = np.concatenate([[0], np.cumsum(counts)])
        ids = self._pool.take(
            np.repeat((spans >> 32) - offsets[:-1], counts) + np.arange(offsets[-1])
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return ids, np.diff(offsets[np.searchsorted(starts, text_starts)])

    def _add_words(self, words: list[bytes]) -> list[int]:
        """Append the token ids of `words` to the pool. Return each word's span, packed as `offset << 32 | count`."""
        unique_words = list(dict.fromkeys(words))
        ids, counts = _flatten(
            [self._encode_word(word.decode()) for word in unique_words]
        )
        start, self._pool_used = self._pool_used, self._pool_used + ids.size
        if self._pool_used > self._pool.size:
            self._pool = np.resize(self._pool, self._pool_used)
        self._pool[start : self._pool_used] = ids
        spans = dict(
            zip(
                unique_words,
                (((start + np.cumsum(counts) - counts) << 32) | counts).tolist(),
            )
        )
        return [spans[word] for word in words]

    def _encode_word(self, word: str) -> list[int]:
        if _LATIN_WORD.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def create_encoder(definition: str) -> TextEncoder:
    """Return the fastest encoder that exactly matches the tokenizer in the JSON string `definition`."""
    config = json.loads(definition)
    steps = [
        *(config["normalizer"] or {}).get("normalizers", []),
        *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    is_wordwise = steps == WORDWISE_STEPS and all(
        token["special"] for token in config["added_tokens"]
    )
    return WordwiseEncoder(definition) if is_wordwise else TextEncoder(definition)


def _split_words(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and split on whitespace and before trailing punctuation, as the tokenizer does."""
    data = np.frombuffer(text, np.uint8).copy()
    is_upper = (data[:-1] - np.uint8(ord("A")) < 26) & (
        data[1:] < _FIRST_COMBINING_BYTE
    )
    data[:-1] += is_upper * np.uint8(ord("a") - ord("A"))
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    is_space = byte_classes == _SPACE
    is_punct_boundary = (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _MARK)
    starts = np.flatnonzero((is_space[:-1] > is_space[1:]) | is_punct_boundary) + 1
    ends = np.flatnonzero((is_space[:-1] < is_space[1:]) | is_punct_boundary) + 1
    return data.tobytes(), starts, ends


def _flatten(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(
        map(len, lists), np.int64
    )
