"""Estimate password entropy from the minimum-cost segmentation into known patterns.

An attacker tries dictionary words, dates, repeats and keyboard walks before brute force
(Wheeler, 2016). Costs are in bits (log2 of the number of guesses), so they are additive
across consecutive matches.
"""

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

SHORTEST_WORD, LONGEST_WORD = 3, 24
MAX_REPEAT_PERIOD = 16
MAX_KEYBOARD_WALK_LENGTH = 16
# Cost of choosing the pattern type, added once per match.
MATCH_PENALTY_BITS = 2.0
FIRST_YEAR, LAST_YEAR = 1900, 2049

# Common passwords and placeholder words, roughly ordered by frequency.
COMMON_WORDS = (
    """password secret token key api your here change changeme example test admin
    default none null true false required redacted hidden placeholder sample dummy string value
    user pass root login welcome letmein master hello dragon monkey iloveyou sunshine princess
    football baseball shadow summer winter love incorrect invalid expired missing empty unknown
    optional stored correct wrong protected encrypted changed""".split()
)
# Maps common leetspeak characters back to letters.
LEET_SUBSTITUTIONS = str.maketrans("@4310$5!7", "aaeiossit")
# US keyboard rows as (unshifted, shifted, horizontal offset in key widths).
KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
KEY_POSITIONS = {
    char: (row, column + offset, is_shifted)
    for row, (unshifted, shifted, offset) in enumerate(KEYBOARD_ROWS)
    for is_shifted, chars in enumerate((unshifted, shifted))
    for column, char in enumerate(chars)
}
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19\d\d|20[0-4]\d)"
YEAR_PATTERN = re.compile(_YEAR, re.ASCII)
DATE_PATTERN = re.compile(
    rf"(?:{_YEAR}|\d\d)([-/._]?){_MONTH}\1{_DAY}"
    rf"|(?:{_DAY}([-/._]?){_MONTH}\2|{_MONTH}([-/._]?){_DAY}\3)(?:{_YEAR}|\d\d)",
    re.ASCII,
)


class PatternMatch(NamedTuple):
    """A match of one pattern over the span [`start`, `end`), with its cost in bits."""

    pattern: str
    start: int
    end: int
    bits: float


class EntropyEstimator:
    """Estimates entropy using a ranked dictionary: common passwords, then `words` in order."""

    def __init__(self, words: Iterable[str] = ()):
        ranked = dict.fromkeys([*COMMON_WORDS, *words])
        self._word_bits = {
            word: math.log2(rank) for rank, word in enumerate(ranked, start=1)
        }

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost in bits, or 0 for an empty string."""
        return sum(match.bits + MATCH_PENALTY_BITS for match in self.segment(value))

    def costs_at_least(self, value: str, min_bits: float) -> bool:
        """Return whether the cost is at least `min_bits`, exiting early once that is certain.

        Words, dates and keyboard walks have bounded length, and truncating a long random span
        or repeat never raises its cost. The minimum cost over a long enough sliding window of
        consecutive prefixes is therefore a lower bound on the total cost.
        """
        recent_costs = deque(
            [0.0], maxlen=max(LONGEST_WORD, MAX_REPEAT_PERIOD, MAX_KEYBOARD_WALK_LENGTH)
        )
        for cost, _ in self._prefixes(value):
            recent_costs.append(cost)
            if min(recent_costs) >= min_bits:
                break
        return recent_costs[-1] >= min_bits

    def segment(self, value: str) -> list[PatternMatch]:
        """Return the minimum-cost sequence of matches covering `value`, in linear time."""
        last_matches = [match for _, match in self._prefixes(value)]
        matches = last_matches[-1:]
        while matches and matches[-1].start:
            matches.append(last_matches[matches[-1].start - 1])
        return matches[::-1]

    def _prefixes(self, value: str) -> Iterator[tuple[float, PatternMatch]]:
        """Yield the minimum cost and final match of each prefix, shortest first.

        Uses dynamic programming, where `min_costs[end]` is the minimum cost of `value[:end]`.
        Random spans and repeats have unbounded length, so their best start positions are
        tracked incrementally.
        """
        min_costs = [0.0]
        random_span = PatternMatch("random", 0, 0, 0.0)
        repeat_starts: dict[int, int] = {}
        for end, char in enumerate(value, start=1):
            if min_costs[-1] < min_costs[random_span.start] + random_span.bits:
                random_span = PatternMatch("random", end - 1, end, 0.0)
            random_span = random_span._replace(
                end=end, bits=random_span.bits + _brute_force_bits(char)
            )
            candidates = [
                random_span,
                *self._words(value, end),
                *_match_dates(value, end),
                *_match_keyboard_walks(value, end),
                *_match_repeats(value, end, repeat_starts, min_costs),
            ]
            best_match = min(
                candidates, key=lambda match: min_costs[match.start] + match.bits
            )
            min_costs.append(
                min_costs[best_match.start] + best_match.bits + MATCH_PENALTY_BITS
            )
            yield min_costs[-1], best_match

    def _words(self, value: str, end: int) -> Iterator[PatternMatch]:
        """Yield dictionary matches ending at `end`.

        Each uppercase letter or leetspeak substitution adds one bit. An all-uppercase word adds
        only one bit for its case.
        """
        for start in range(max(end - LONGEST_WORD, 0), end - SHORTEST_WORD + 1):
            token = value[start:end]
            lowered = token.lower()
            word = (
                lowered
                if lowered in self._word_bits
                else lowered.translate(LEET_SUBSTITUTIONS)
            )
            if word in self._word_bits:
                case_bits = 1 if token.isupper() else sum(map(str.isupper, token))
                leet_bits = sum(a != b for a, b in zip(word, lowered))
                yield PatternMatch(
                    "word", start, end, self._word_bits[word] + case_bits + leet_bits
                )


def _brute_force_bits(char: str) -> float:
    """Return log2 of the character class size, plus half a bit for guessing the class."""
    return math.log2(10 if char.isdigit() else 26 if char.isalpha() else 33) + 0.5


def _match_dates(value: str, end: int) -> Iterator[PatternMatch]:
    if not value[end - 1].isdigit():
        return
    year_bits = math.log2(LAST_YEAR - FIRST_YEAR + 1)
    if end >= 4 and YEAR_PATTERN.fullmatch(value, end - 4, end):
        yield PatternMatch("date", end - 4, end, year_bits)
    for start in (end - 6, end - 8, end - 10):
        if start >= 0 and DATE_PATTERN.fullmatch(value, start, end):
            separator_bits = 0 if value[start:end].isdigit() else 2
            yield PatternMatch(
                "date", start, end, year_bits + math.log2(366) + separator_bits
            )


def _match_keyboard_walks(value: str, end: int) -> Iterator[PatternMatch]:
    """Yield keyboard walks of three or more adjacent keys ending at `end`.

    The cost covers the starting key, length, direction changes and Shift key changes.
    """
    bits = math.log2(len(KEY_POSITIONS))
    direction = None
    for start in range(end - 2, max(end - MAX_KEYBOARD_WALK_LENGTH, 0) - 1, -1):
        if value[start] not in KEY_POSITIONS or value[start + 1] not in KEY_POSITIONS:
            return
        dy, dx, shift_change = (
            b - a
            for a, b in zip(
                KEY_POSITIONS[value[start]], KEY_POSITIONS[value[start + 1]]
            )
        )
        if max(abs(dy), abs(dx)) != 1:
            return
        bits += math.log2(6) * ((dy, dx) != direction) + abs(shift_change)
        direction = (dy, dx)
        if end - start >= 3:
            yield PatternMatch(
                "walk", start, end, bits + math.log2(MAX_KEYBOARD_WALK_LENGTH) / 2
            )


def _match_repeats(
    value: str, end: int, starts: dict[int, int], min_costs: list[float]
) -> Iterator[PatternMatch]:
    """Yield spans ending at `end` that repeat the preceding substring at least once in full.

    The cost depends on the period, plus a fixed amount for the length. `starts` is updated in
    place and maps each period to the lowest-cost start found so far for its current repeat.
    """
    for period in range(1, min(MAX_REPEAT_PERIOD, end // 2) + 1):
        start = end - period
        if value[start:end] != value[start - period : start]:
            starts.pop(period, None)
            continue
        starts[period] = min(
            starts.get(period, start), start, key=min_costs.__getitem__
        )
        yield PatternMatch("repeat", starts[period], end, math.log2(period) + 3)
