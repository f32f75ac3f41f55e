"""Tokenization rules.

Each line is lowercased and split into candidate tokens, or *pieces*: runs of letters, digits, dots and
hyphens. A piece is a *token* if it fully matches the word or number pattern. Nothing is trimmed or parsed,
so ``people.`` is not a token, while ``1950.`` and ``192.168.0.1`` are numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, when

# Token types.
WORD = "WORD"
NUMBER = "NUMBER"

# Regex character classes for pieces, words and numbers (after the optional minus sign).
PIECE_CHARACTER = "[a-z0-9.-]"
WORD_CHARACTER = "[a-z-]"
NUMBER_CHARACTER = "[0-9.]"


@dataclass(frozen=True)
class TokenRules:
    """Length bounds for words and numbers, and whether a minus sign counts toward a number's length."""

    word_length: tuple[int, int] = (6, 24)
    number_length: tuple[int, int] = (4, 16)
    sign_in_length: bool = True

    def __post_init__(self) -> None:
        for min_length, max_length in (self.word_length, self.number_length):
            if not 1 <= min_length <= max_length:
                raise ValueError(
                    f"not a range of token lengths: {min_length} to {max_length}"
                )

    @property
    def word_pattern(self) -> str:
        return _repeat_pattern(WORD_CHARACTER, *self.word_length)

    @property
    def number_pattern(self) -> str:
        min_length, max_length = self.number_length
        unsigned_pattern = _repeat_pattern(NUMBER_CHARACTER, min_length, max_length)
        if not self.sign_in_length:
            return f"-?{unsigned_pattern}"
        if max_length == 1:
            return unsigned_pattern
        return f"{unsigned_pattern}|-{_repeat_pattern(NUMBER_CHARACTER, max(min_length - 1, 1), max_length - 1)}"

    @property
    def token_pattern(self) -> str:
        return f"{self.word_pattern}|{self.number_pattern}"

    def tokens(self, line: Column | str) -> Column:
        """Extract the words and numbers from a line, in order."""
        return _extract_pieces(line, self.token_pattern)

    def words(self, line: Column | str) -> Column:
        """Extract the words from a line, in order."""
        return _extract_pieces(line, self.word_pattern)

    def has_token(self, line: Column | str) -> Column:
        """Return whether a line contains at least one token."""
        return lower(line).rlike(_with_boundaries(self.token_pattern))


# Reports count the minus sign toward a number's length; token, adjacent-pair and stripe counts do not.
SIGN_INCLUDED_RULES = TokenRules()
SIGN_EXCLUDED_RULES = TokenRules(sign_in_length=False)


def pieces(line: Column | str) -> Column:
    """Extract all pieces from a line, in order, including those that are not valid tokens."""
    return regexp_extract_all(lower(line), lit(f"{PIECE_CHARACTER}+"), 0)


def is_number(token: Column) -> Column:
    """Return whether a token starts with a digit or dot, after an optional minus sign.

    This is enough to distinguish numbers from words. Digits and the dot fall between ``.`` (inclusive)
    and ``:`` (exclusive) in byte order, so string comparisons avoid a second regex match.
    """
    return (token < ":") & ((token >= ".") | ((token >= "-.") & (token < "-:")))


def is_word(token: Column) -> Column:
    """Return whether a token is a word, or null for a null token."""
    return ~is_number(token)


def token_kind(token: Column) -> Column:
    """Classify a token as ``WORD`` or ``NUMBER``."""
    return when(is_number(token), NUMBER).otherwise(WORD)


def _repeat_pattern(char_class: str, min_length: int, max_length: int) -> str:
    # Use a possessive quantifier: a shorter match cannot be a whole piece, so backtracking would be wasted.
    return f"{char_class}{{{min_length},{max_length}}}+"


def _with_boundaries(pattern: str) -> str:
    return f"(?<!{PIECE_CHARACTER})(?:{pattern})(?!{PIECE_CHARACTER})"


def _extract_pieces(line: Column | str, pattern: str) -> Column:
    # A single regex pass stays in whole-stage codegen and avoids allocating non-matching pieces.
    return regexp_extract_all(lower(line), lit(_with_boundaries(pattern)), 0)
