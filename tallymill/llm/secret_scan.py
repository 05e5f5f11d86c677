"""Detect credentials in text using known patterns and Shannon entropy."""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallymill.llm.corpus import make_row_udf

Span = tuple[str, int, int]

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}


class CharacterClass(NamedTuple):
    """A rule that flags strings of `characters` wherever a sliding `window` exceeds `bits` of entropy.

    A string shorter than the window but at least `shortest` characters long is evaluated as a whole,
    with the threshold scaled in proportion to the maximum entropy for its length.
    """

    kind: str
    characters: str
    window: int
    bits: float
    shortest: int | None = None

    def stretches(self, candidate: str) -> list[list[int]]:
        if len(candidate) >= self.window:
            return find_high_entropy_spans(candidate, self.window, self.bits)
        return find_high_entropy_spans(
            candidate, len(candidate), self.bits * math.log(len(candidate), self.window)
        )


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, bits=3.0, shortest=16),
    # Excludes the "=" padding character, which also separates keys from values.
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=24, bits=4.0, shortest=16),
    # Smaller alphabets repeat characters more often. About 99.5% of random windows exceed these thresholds.
    CharacterClass("entropy_base36", "a-z0-9", window=24, bits=3.5, shortest=16),
    # Includes all ten digits to also cover the extended-hex and Crockford alphabets.
    CharacterClass("entropy_base32", "A-Z0-9", window=24, bits=3.45, shortest=16),
)

# High-entropy false positives, in the order they are masked out of a candidate.
ALLOW_LIST = (
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    r"sha(?:1|256|384|512)-.*",
    r"[/_-]?(?i:examples?|placeholders?)[/_-]*|abcdefgh[a-z]*|ABCDEFGH[A-Z]*|01234567[0-9]*",
    # Match entire words, identifiers and paths first, then delimited words within a candidate.
    r"\A(?:[A-Za-z][a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[/_-]++(?:[a-z]{1,2}+(?![a-zA-Z0-9])|v?[0-9]++)?+)++\Z",
    r"[/_-]?(?<![A-Za-z0-9+])(?:[A-Za-z][a-z]{2,}+|[A-Z]{3,}+)(?![A-Za-z0-9+])[/_-]*+",
    r"\A[0-9]+\Z",
)


def scan_secrets(
    docs: DataFrame,
    *,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each finding in `text`.

    Findings are sorted by start offset, then by kind in declaration order. `SECRET_PATTERNS` matches
    are leftmost and do not overlap within a kind. For assignments, the span covers only the value,
    or starts at the key if `whole_matches` is set.

    Every contiguous sequence of one character class is also a candidate. Its `allow_list` matches
    are masked, and the remaining high-entropy spans are reported. The allow-list never suppresses a
    `SECRET_PATTERNS` match. A class skips spans that earlier classes fully reported or allowed.

    Every row, including duplicates, is scanned independently and without truncation. Null or empty
    texts have no findings. An existing `secrets` column is replaced and other columns are preserved.
    Empty input produces an empty result.
    """
    scan_udf = make_row_udf(
        build_scanner(classes, allow_list, whole_matches),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("secrets", scan_udf("text"))


def build_scanner(
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    whole_matches: bool = False,
) -> Callable[[str | None], list[Span]]:
    """Build the function that `scan_secrets` applies to each text."""
    secret_patterns = {
        kind: (re.compile(pattern), min_length)
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
    }
    candidate_patterns = {
        rule: re.compile(f"[{rule.characters}]{{{rule.shortest or rule.window},}}")
        for rule in classes
    }
    allow_patterns = [re.compile(pattern) for pattern in allow_list]

    def mask_allowed(candidate: str) -> str:
        for allow_pattern in allow_patterns:
            candidate = " ".join(
                allow_pattern.sub(lambda match: " " * len(match[0]), segment)
                for segment in candidate.split(" ")
            )
        return candidate

    def iter_findings(text: str) -> Iterator[Span]:
        for kind, (pattern, min_length) in secret_patterns.items():
            matches = (
                match
                for match in pattern.finditer(text)
                if len(match[pattern.groups]) >= min_length
            )
            yield from (
                (kind, *match.span(0 if whole_matches else pattern.groups))
                for match in matches
            )
        covered = bytearray(len(text))
        for rule, pattern in candidate_patterns.items():
            for match in pattern.finditer(text):
                masked = mask_allowed(match[0])
                for segment in pattern.finditer(masked):
                    for span in rule.stretches(segment[0]):
                        start, end = (
                            match.start() + segment.start() + offset for offset in span
                        )
                        if 0 in covered[start:end]:
                            yield rule.kind, start, end
                        covered[start:end] = b"\1" * (end - start)
                for gap in re.finditer(" +", masked):
                    covered[match.start() + gap.start() : match.start() + gap.end()] = (
                        b"\1" * len(gap[0])
                    )

    return lambda text: sorted(iter_findings(text or ""), key=lambda span: span[1])


def iter_window_entropies(candidate: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, updating only two character counts per step."""
    n_log_n = [0.0, *(n * math.log2(n) for n in range(1, window_size + 1))]
    counts, total = dict.fromkeys(candidate, 0), 0.0
    for end, incoming_char in enumerate(candidate, start=1):
        counts[incoming_char] = n = counts[incoming_char] + 1
        total += n_log_n[n] - n_log_n[n - 1]
        if end >= window_size:
            yield (n_log_n[window_size] - total) / window_size
            outgoing_char = candidate[end - window_size]
            counts[outgoing_char] = n = counts[outgoing_char] - 1
            total += n_log_n[n] - n_log_n[n + 1]


def find_high_entropy_spans(
    candidate: str, window_size: int, threshold_bits: float
) -> list[list[int]]:
    """Merge windows with entropy above `threshold_bits` into spans, absorbing any remainder shorter than a window."""
    spans: list[list[int]] = []
    for start, entropy in enumerate(iter_window_entropies(candidate, window_size)):
        if entropy > threshold_bits:
            if not spans or start - spans[-1][1] >= window_size:
                spans.append([start if start >= window_size else 0, 0])
            spans[-1][1] = (
                start + window_size
                if start + 2 * window_size <= len(candidate)
                else len(candidate)
            )
    return spans
