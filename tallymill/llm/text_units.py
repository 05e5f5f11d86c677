"""Segment text into normalised lines, paragraphs, sentences and windows, preserving the original offsets."""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_128_digest

from tallymill.llm.word_windows import select_windows, get_window_size

# Delimiter pattern for each unit type.
SEPARATORS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n\s*\n")}

_SENTENCE_END = re.compile(r"[.!?] +")
# These end a clause only before whitespace or closing punctuation. Elsewhere they are part of a token, as in != or 1.5.
_CLAUSE_MARKS = ".,;:!?"
_CLOSING_MARKS = f"{_CLAUSE_MARKS})"
_QUOTES = "\"'"
_CHARACTERS_AT_ONCE = 1 << 16
# With 96-bit digests, the probability of any collision among a trillion distinct units is below 1 in 100,000.
_DIGEST_BYTES = 12


class TextUnits(NamedTuple):
    """A text's units, ordered by start position. `spans` holds their offsets in `text`, and `ranges` in `words`."""

    text: str | None
    spans: np.ndarray
    ranges: np.ndarray
    words: bytes

    def digests(self) -> list[bytes]:
        return [
            xxh3_128_digest(self.words[start:end])[:_DIGEST_BYTES]
            for start, end in zip(*self.ranges.T.tolist())
        ]


@dataclass(frozen=True)
class TextSegmenter:
    """Splits each text independently into the units described in `remove_repeated_units`."""

    separator: re.Pattern[str]
    min_words: int
    sentence_words: int | None
    passage_words: int
    run_words: int

    def __post_init__(self) -> None:
        if self.run_words < 3:
            raise ValueError("run_words must be at least 3")

    def cut(self, texts: Iterable[str | None]) -> Iterator[TextUnits]:
        """Yield the units of each text. Short texts are batched into a single character array."""
        batch, n_chars = [], 0
        for text in texts:
            batch.append(text)
            n_chars += len(text or "") + 1
            if n_chars >= _CHARACTERS_AT_ONCE:
                yield from self._cut_together(batch)
                batch, n_chars = [], 0
        if batch:
            yield from self._cut_together(batch)

    def _cut_together(self, texts: list[str | None]) -> Iterator[TextUnits]:
        joined_text = "".join(f"{text or ''}\0" for text in texts)
        text_bounds = np.cumsum([0, *(len(text or "") + 1 for text in texts)])
        words, word_bounds, word_offsets = _normalise(joined_text)

        bounds = np.concatenate(
            [text_bounds, _find_match_ends(self.separator, joined_text)]
        )
        span_arrays = [_get_spans_between(bounds, word_offsets, self.min_words)]
        if self.sentence_words:
            bounds = np.concatenate(
                [
                    bounds,
                    _find_match_ends(_SENTENCE_END, joined_text),
                    _find_match_ends(SEPARATORS["line"], joined_text) - 1,
                ]
            )
            span_arrays += self._of_sentences(
                _get_spans_between(bounds, word_offsets, 1), word_offsets, text_bounds
            )

        spans = np.concatenate(span_arrays)
        word_ranges = word_offsets.searchsorted(spans)
        if self.sentence_words:
            windows = select_windows(
                words,
                word_bounds,
                word_offsets.searchsorted(text_bounds),
                self.run_words,
            )
            spans = np.concatenate(
                [spans, _get_window_spans(windows, word_offsets, text_bounds)]
            )
            word_ranges = np.concatenate(
                [word_ranges, windows[:, :1] + [0, get_window_size(self.run_words)]]
            )

        fallback_spans = _get_fallback_spans(spans, word_offsets, text_bounds)
        spans = np.concatenate([spans, fallback_spans])
        word_ranges = np.concatenate(
            [word_ranges, word_offsets.searchsorted(fallback_spans)]
        )

        # Deduplicate units with the same word range. Lines take precedence over smaller unit types.
        unique_indices = np.unique(
            word_ranges @ [word_bounds.size, 1], return_index=True
        )[1]
        spans = spans[unique_indices]
        ranges = word_bounds[word_ranges[unique_indices]]
        unit_bounds = np.searchsorted(
            word_ranges[unique_indices, 0], word_offsets.searchsorted(text_bounds)
        ).tolist()
        for text, offset, start, stop in zip(
            texts, text_bounds, unit_bounds, unit_bounds[1:]
        ):
            yield TextUnits(
                text,
                np.minimum(spans[start:stop] - offset, len(text or "")),
                ranges[start:stop],
                words,
            )

    def _of_sentences(
        self, spans: np.ndarray, places: np.ndarray, text_bounds: np.ndarray
    ) -> list[np.ndarray]:
        """Return the spans of long sentences, and of the minimal passages starting or ending with each short one."""
        starts, stops = places.searchsorted(spans).T
        is_long = stops - starts >= self.sentence_words
        short_indices = np.flatnonzero(~is_long)
        forward_ends = np.searchsorted(
            stops, starts[short_indices] + self.passage_words
        )
        backward_starts = (
            np.searchsorted(
                starts, stops[short_indices] - self.passage_words, side="right"
            )
            - 1
        )
        passages = np.column_stack(
            [
                np.append(short_indices, backward_starts),
                np.append(forward_ends, short_indices),
            ]
        )
        passages = passages[(passages[:, 0] >= 0) & (passages[:, 1] < len(spans))]
        text_indices = np.searchsorted(text_bounds, spans[:, 0], side="right")[passages]
        return [
            spans[is_long],
            spans[passages[text_indices[:, 0] == text_indices[:, 1]], [0, 1]],
        ]


def _find_match_ends(pattern: re.Pattern[str], text: str) -> np.ndarray:
    return np.fromiter(map(re.Match.end, pattern.finditer(text)), np.int64)


def _get_spans_between(
    bounds: np.ndarray, places: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the spans between consecutive `bounds` that contain at least `max(min_words, 1)` words."""
    bounds = np.sort(bounds)
    return np.column_stack([bounds[:-1], bounds[1:]])[
        np.diff(places.searchsorted(bounds)) >= max(min_words, 1)
    ]


def _get_fallback_spans(
    spans: np.ndarray, places: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Return the full span of each text that contains at least one word but has no entry in `spans`."""
    text_spans = _get_spans_between(text_bounds, places, 1)
    text_indices = np.searchsorted(text_spans[:, 0], spans[:, 0], side="right") - 1
    return np.delete(text_spans, text_indices, axis=0)


def _get_window_spans(
    windows: np.ndarray, places: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Return each window's span, from its first word to the word after the window, clipped to the end of its text."""
    spans = places[windows]
    return np.minimum(
        spans, text_bounds[np.searchsorted(text_bounds, spans[:, :1], side="right")]
    )


def _normalise(text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the space-terminated normalised words, their byte boundaries, and their start offsets in `text`.

    The offsets end with `len(text)`. The text is processed in chunks to bound the size of per-character arrays.
    """
    word_chunks = []
    word_bounds = [[0]]
    word_offsets = []
    n_bytes = 0
    was_in_word = False
    for start in range(0, len(text), 2 * _CHARACTERS_AT_ONCE):
        stop = start + 2 * _CHARACTERS_AT_ONCE
        folded, byte_lengths = _fold_text(
            text[start:stop], text[stop : stop + 1] or " "
        )
        in_word = folded != ord(" ")
        prev_in_word = np.append(was_in_word, in_word[:-1])
        collapsed = folded[in_word | prev_in_word]
        word_chunks.append(collapsed.tobytes())
        word_bounds.append(n_bytes + 1 + np.flatnonzero(collapsed == ord(" ")))
        word_offsets.append(
            np.repeat(np.arange(start, start + byte_lengths.size), byte_lengths)[
                in_word & ~prev_in_word
            ]
        )
        n_bytes = n_bytes + collapsed.size
        was_in_word = in_word[-1]
    word_bounds = np.concatenate(word_bounds)
    return (
        b"".join(word_chunks),
        word_bounds,
        np.concatenate([*word_offsets, [len(text)]]),
    )


def _fold_text(text: str, next_char: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised bytes of `text` and the byte count per input character, using `next_char` as lookahead."""
    code_points = np.frombuffer((text + next_char).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    alphabet = np.union1d(np.flatnonzero(np.bincount(code_points)), ord(" "))
    folded_forms = {
        chr(code_point): _fold_character(chr(code_point)) for code_point in alphabet
    }
    form_lengths, is_clause_mark, ends_clause = (
        np.zeros(alphabet[-1] + 1, dtype) for dtype in (np.intp, bool, bool)
    )
    form_lengths[alphabet] = [len(form) for form in folded_forms.values()]
    is_clause_mark[alphabet] = [
        character in _CLAUSE_MARKS for character in folded_forms
    ]
    ends_clause[alphabet] = [
        form.isspace() or character in _CLOSING_MARKS
        for character, form in folded_forms.items()
    ]

    mark_indices = np.flatnonzero(is_clause_mark[code_points[:-1]])
    code_points[mark_indices[ends_clause[code_points[mark_indices + 1]]]] = ord(" ")
    byte_lengths = form_lengths[code_points[:-1]]
    end_offsets = np.cumsum(byte_lengths)
    source_indices = np.repeat(
        np.cumsum(form_lengths)[code_points[:-1]] - end_offsets, byte_lengths
    ) + np.arange(end_offsets[-1])
    return (
        np.frombuffer(b"".join(folded_forms.values()), np.uint8)[source_indices],
        byte_lengths,
    )


def _fold_character(character: str) -> bytes:
    """Apply NFKD and case folding. Whitespace, control characters, quotes and non-ASCII sentence punctuation become a space."""
    category = unicodedata.category(character)
    if (
        category[0] in "ZC"
        or character in _QUOTES
        or (category in ("Po", "Pi", "Pf") and not character.isascii())
    ):
        return b" "
    return unicodedata.normalize(
        "NFKD", unicodedata.normalize("NFKD", character).casefold()
    ).encode()
