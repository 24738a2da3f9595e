"""Estimate password strength in bits from the minimum-cost segmentation into patterns (based on Wheeler, 2016)."""

import re
from collections.abc import Iterator, Sequence
from datetime import date
from math import inf, log2
from typing import NamedTuple

# Common passwords and placeholder words, most likely first.
COMMON_WORDS = tuple("""
    password secret token key api your my test example admin change me here none null true false root user pass
    default demo sample dummy fake placeholder redacted hidden required optional string value insert enter replace
    the this with goes todo new old access auth private public client server local dev prod env environ get config
    settings name login welcome letmein hello world foo bar guest master dragon monkey football baseball iloveyou
    love sunshine princess shadow superman batman summer winter spring autumn trustno database correct incorrect
    """.split())

# US keyboard rows, unshifted and shifted. Each starts half a key to the right of the one above.
_KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (y, 2 * x + y)
    for y, row in enumerate(_KEYBOARD_ROWS)
    for keys in row
    for x, key in enumerate(keys)
}
_NEIGHBOUR_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

_LEET_SUBSTITUTIONS = str.maketrans("@4310$57", "aaeiosst")
_ALPHABETS = (
    ("[a-z]", 26),
    ("[A-Z]", 26),
    ("[0-9]", 10),
    (r"[ -/:-@\[-`{-~]", 33),
    ("[^ -~]", 100),
)
_YEAR = r"(?P<year>(?:19|20)?\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_DATE_PATTERNS = [
    re.compile(rf"{first}(?P<mark>[-/._]?){second}(?P=mark){third}", re.ASCII)
    for first, second, third in (
        (_YEAR, _MONTH, _DAY),
        (_DAY, _MONTH, _YEAR),
        (_MONTH, _DAY, _YEAR),
    )
]

# Fixed cost per match for choosing the pattern type.
_PATTERN_BITS = 2.0

# Longer walks and repeats are split into several matches, which keeps the search linear in the input length.
_MAX_PATTERN_LENGTH = 128
_MAX_REPEAT_UNIT_LENGTH = 16


class PatternMatch(NamedTuple):
    """A span ``[start, end)`` that matches one ``kind`` of pattern and takes ``2 ** bits`` guesses."""

    kind: str
    start: int
    end: int
    bits: float


class GuessModel:
    """Model an attack using a dictionary of ``words`` (most likely first), dates, repeats and keyboard walks."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self._ranks = {
            word.lower(): rank for rank, word in reversed(list(enumerate(words, 1)))
        }
        self._longest_word = max(map(len, self._ranks), default=0)

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost in bits, or zero for an empty value."""
        return sum(match.bits for match in self.segment(value))

    def segment(self, value: str) -> list[PatternMatch]:
        """Find the minimum-cost sequence of matches covering the value, using dynamic programming over prefixes."""
        cost = [0.0] + [inf] * len(value)
        last_match = [None] * (len(value) + 1)
        for match in self.pieces(value):
            if cost[match.start] + match.bits < cost[match.end]:
                cost[match.end], last_match[match.end] = (
                    cost[match.start] + match.bits,
                    match,
                )
        path, match = [], last_match[-1]
        while match:
            if path and match.kind == path[-1].kind == "brute":
                next_match = path.pop()
                match = PatternMatch(
                    "brute", match.start, next_match.end, match.bits + next_match.bits
                )
            path.append(match)
            match = last_match[match.start]
        return path[::-1]

    def pieces(self, value: str) -> Iterator[PatternMatch]:
        """Yield all candidate matches in the value, ordered by start position."""
        brute_force_bits = log2(
            sum(size for pattern, size in _ALPHABETS if re.search(pattern, value)) or 1
        )
        for start, character in enumerate(value):
            yield PatternMatch("brute", start, start + 1, brute_force_bits)
            if character in " _-.":
                yield PatternMatch("separator", start, start + 1, _PATTERN_BITS)
            ahead = value[start : start + _MAX_PATTERN_LENGTH]
            for kind, matcher in (
                ("word", self._words),
                ("date", _match_dates),
                ("repeat", self._repeats),
                ("walk", _match_walks),
            ):
                for size, bits in matcher(ahead):
                    yield PatternMatch(kind, start, start + size, _PATTERN_BITS + bits)

    def _words(self, ahead: str) -> Iterator[tuple[int, float]]:
        for size in range(2, min(self._longest_word, len(ahead)) + 1):
            prefix = ahead[:size]
            lower = prefix.lower()
            for word in {
                lower,
                lower.translate(_LEET_SUBSTITUTIONS),
            } & self._ranks.keys():
                case_bits = (
                    0
                    if prefix == lower
                    else 1 if prefix in (lower.upper(), lower.capitalize()) else size
                )
                yield size, log2(self._ranks[word]) + case_bits + sum(
                    a != b for a, b in zip(word, lower)
                )

    def _repeats(self, ahead: str) -> Iterator[tuple[int, float]]:
        for size in range(1, _MAX_REPEAT_UNIT_LENGTH + 1):
            unit, count = ahead[:size], 2
            # Skip periodic units, which a shorter unit already covers.
            if ahead.startswith(unit, size) and unit not in (unit * 2)[1:-1]:
                unit_bits = self.bits(unit)
                while ahead.startswith(unit, (count - 1) * size):
                    yield count * size, unit_bits + log2(count)
                    count += 1


def _match_dates(ahead: str) -> Iterator[tuple[int, float]]:
    if not re.match(r"\d[-/._\d]{3}", ahead):
        return
    if re.match(r"(19|20)\d\d", ahead):
        yield 4, log2(200)
    for size in range(6, min(10, len(ahead)) + 1):
        for match in filter(
            None, (pattern.fullmatch(ahead, 0, size) for pattern in _DATE_PATTERNS)
        ):
            try:
                date(int(match["year"]) or 2000, int(match["month"]), int(match["day"]))
            except ValueError:
                continue
            yield size, log2(365 * 200) + 2 * len(match["mark"])


def _match_walks(ahead: str) -> Iterator[tuple[int, float]]:
    """Match keyboard walks and consecutive character sequences. Each change of direction or case adds to the cost."""
    bits = log2(len(_KEY_POSITIONS))
    directions = set()
    for size, (prev_char, char) in enumerate(zip(ahead, ahead[1:]), 2):
        steps = {ord(char) - ord(prev_char)} & {-1, 1}
        if prev_char in _KEY_POSITIONS and char in _KEY_POSITIONS:
            steps |= {
                (
                    _KEY_POSITIONS[char][0] - _KEY_POSITIONS[prev_char][0],
                    _KEY_POSITIONS[char][1] - _KEY_POSITIONS[prev_char][1],
                )
            } & _NEIGHBOUR_OFFSETS
        if not steps:
            return
        bits += (0 if directions & steps else log2(len(_NEIGHBOUR_OFFSETS) + 2)) + (
            prev_char.isupper() != char.isupper()
        )
        directions = directions & steps or steps
        if size >= 3:
            yield size, bits + log2(size)
