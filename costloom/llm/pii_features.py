"""Candidate generation and segment-level feature extraction for PII tagging."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from costloom.llm.arrays import mix64
from costloom.llm.pii_rules import is_byte, luhn_sum

MAX_ENTITY_TOKENS = 16
FEATURE_BITS = 17

GIVEN_NAMES = """
    Ahmed Alice Ana Anna Barbara Carlos Charles Chloe Daniel David Elena Elizabeth Emily Emma
    Fatima Hans Helen Ivan James Jane Jean Jennifer John Jose Joseph Juan Julia Karen Laura Linda
    Lucas Luis Maria Marie Mary Michael Mohammed Olivia Omar Patricia Paul Peter Pierre Priya
    Richard Robert Sarah Sofia Susan Thomas Wei William Yuki
""".split()
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Sr Sra".split()
STREET_WORDS = "Street St Avenue Ave Road Rd Lane Drive Boulevard Court Way".split()
MONTHS = """
    January February March April May June July August September October November December
""".split()

# Candidate regions surround digits, at signs, titles, and consecutive capitalised words.
# The pattern must work in both Python and Arrow, which uses it as a prefilter.
TRIGGER_PATTERN = (
    r"[0-9@]+|[\[(]at[\])]|[A-ZÀ-Þ][a-zß-ÿ]+ (?:[A-Z]\. )?[A-ZÀ-Þ][a-zß-ÿ]"
    rf"|(?:{'|'.join(TITLES)})\. [A-ZÀ-Þ]"
)

_TRIGGER_RE = re.compile(TRIGGER_PATTERN)
_TOKEN_RE = re.compile(r"[^\W_]+|\S")
_TRIGGER_RADIUS = 32
_GAZETTEERS = {
    "given": GIVEN_NAMES,
    "title": TITLES,
    "street": STREET_WORDS,
    "month": MONTHS,
}
_GAZETTEER_BY_WORD = {
    word: name for name, words in _GAZETTEERS.items() for word in words
}
_HASH_BASE = 0x9E3779B97F4A7C15
_MARGIN = 3


class Token(NamedTuple):
    """An alphanumeric run or a single symbol; ``gap`` is the normalised whitespace before it."""

    text: str
    gap: str
    start: int


_BOUNDARY_TOKEN = Token("", "\n", -1)


def candidate_regions(text: str) -> list[list[Token]]:
    """Return the tokens around each trigger match, merging regions that overlap or touch."""
    intervals = []
    for trigger in _TRIGGER_RE.finditer(text):
        if not intervals or trigger.start() - _TRIGGER_RADIUS > intervals[-1][1]:
            intervals.append([max(trigger.start() - _TRIGGER_RADIUS, 0), 0])
        intervals[-1][1] = trigger.end() + _TRIGGER_RADIUS
    return [
        [_token_from_match(text, match) for match in _TOKEN_RE.finditer(text, *bounds)]
        for bounds in intervals
    ]


class Segments:
    """Candidate segments of regions concatenated into ``tokens``, separated by boundary tokens."""

    def __init__(self, regions: Sequence[list[Token]]):
        self.tokens = [_BOUNDARY_TOKEN] * _MARGIN
        region_starts = []
        for region in regions:
            region_starts.append(len(self.tokens))
            self.tokens += [*region, *[_BOUNDARY_TOKEN] * _MARGIN]
        self.firsts = np.array(region_starts, np.int64)
        padded_keys = [token[:2] for token in self.tokens] + [_BOUNDARY_TOKEN[:2]] * (
            MAX_ENTITY_TOKENS + _MARGIN
        )
        vocab = {key: index for index, key in enumerate(dict.fromkeys(padded_keys))}
        attribute_table = np.array([_describe(*key) for key in vocab], np.uint64)
        self._each = _SegmentAttributes(
            *attribute_table[[vocab[key] for key in padded_keys]].T.copy()
        )

        # Exclusive prefix sums let us compute any segment's features by subtraction.
        self._before = _SegmentAttributes(*map(_exclusive_cumsum, self._each))
        powers = np.cumprod(np.full(len(padded_keys), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(padded_keys), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._patterns = [
            _exclusive_cumsum((shape + self._each.gap) * powers)
            for shape in (self._each.shape, self._each.exact_shape)
        ]
        has_odd_digit_count = (self._before.n_digits + self._each.n_digits) % 2 == 1
        self._checksums = [
            _exclusive_cumsum(
                np.where(
                    has_odd_digit_count == ends_odd,
                    self._each.luhn,
                    self._each.shifted_luhn,
                )
            )
            for ends_odd in (False, True)
        ]

    def features(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a ``[start, length - 1]`` mask of segments within one region, and their feature IDs."""
        attrs, prefix_sums = self._each, self._before
        ends = starts[:, None] + np.arange(1, MAX_ENTITY_TOKENS + 1)
        valid_mask = prefix_sums.is_border[ends] == prefix_sums.is_border[starts, None]
        first = np.broadcast_to(starts[:, None], ends.shape)[valid_mask]
        end = ends[valid_mask]
        last = end - 1

        def capped_count(sums: np.ndarray, max_count: int) -> np.ndarray:
            return np.minimum(sums[end] - sums[first], np.uint64(max_count))

        pattern, exact_pattern = (
            (sums[end] - sums[first + 1]) * self._inverse_powers[first]
            for sums in self._patterns
        )
        even_checksum, odd_checksum = (
            sums[end] - sums[first] for sums in self._checksums
        )
        passes_luhn = (
            np.where(prefix_sums.n_digits[end] % 2 == 1, odd_checksum, even_checksum)
            % 10
            == 0
        )
        n_digits = capped_count(prefix_sums.n_digits, 24)
        n_words = capped_count(prefix_sums.is_lower, 4)
        feature_templates = [
            (end - first,),
            (attrs.shape[first], pattern),
            (attrs.exact_shape[first], exact_pattern),
            (attrs.shape[first], pattern, capped_count(prefix_sums.over_255, 1)),
            (n_digits, n_words),
            (n_digits >= 13, passes_luhn),
            (
                capped_count(prefix_sums.is_at, 2),
                n_words,
                capped_count(prefix_sums.is_spaced, 6) - attrs.is_spaced[first],
            ),
            (attrs.word[first],),
            (attrs.word[last],),
            (attrs.shape[first], attrs.shape[last]),
            (attrs.word[first - 1],),
            (attrs.word[first - 2],),
            (attrs.word[first - 3],),
            (
                attrs.shape[first - 2],
                attrs.shape[first - 1],
                attrs.gap[first],
                attrs.shape[first],
            ),
            (attrs.gap[first], attrs.shape[first - 1]),
            (attrs.gap[end], attrs.shape[end], attrs.gap[end + 1]),
            (attrs.shape[last], attrs.gap[end], attrs.exact_shape[end]),
        ]
        features = np.empty((len(feature_templates), len(first)), np.intp)
        for row, (seed, components) in enumerate(
            zip(
                mix64(np.arange(len(feature_templates))), feature_templates, strict=True
            )
        ):
            hashes = seed
            for component in components:
                hashes = (hashes + component.astype(np.uint64, copy=False)) * np.uint64(
                    _HASH_BASE
                )
            features[row] = hashes >> np.uint64(64 - FEATURE_BITS)
        return valid_mask, features


class _SegmentAttributes(NamedTuple):
    word: int
    shape: int
    exact_shape: int
    gap: int
    is_border: int
    is_spaced: int
    is_lower: int
    is_at: int
    over_255: int
    n_digits: int
    luhn: int
    shifted_luhn: int


def _token_from_match(text: str, match: re.Match) -> Token:
    previous_char = text[match.start() - 1] if match.start() else "\n"
    gap = "\n" if previous_char == "\n" else " " * previous_char.isspace()
    return Token(match[0], gap, match.start())


def _describe(text: str, gap: str) -> _SegmentAttributes:
    digits = text if text.isascii() and text.isdigit() else ""
    if digits:
        shape = "9"
    elif text.isalpha():
        shape = _GAZETTEER_BY_WORD.get(text) or (
            "Aa" if text.istitle() else "A" if text.isupper() else "a"
        )
    else:
        shape = "a9" if text.isalnum() else text
    exact_shape = f"{shape}{len(text)}" if "9" in shape else shape
    categorical_values = (
        exact_shape if "9" in shape else text.lower(),
        shape,
        exact_shape,
        f"gap{gap}",
    )
    return _SegmentAttributes(
        *(xxh3_64_intdigest(value.encode()) for value in categorical_values),
        is_border=not text,
        is_spaced=bool(gap),
        is_lower=shape == "a",
        is_at=text == "@",
        over_255=not is_byte(digits),
        n_digits=len(digits),
        luhn=luhn_sum(digits),
        shifted_luhn=luhn_sum(digits + "0"),
    )


def _exclusive_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values) - values
