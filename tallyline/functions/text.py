"""Text tokenization helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters and stop words for prose analysis.
PROSE_DELIMITERS = ",;.?!-:@[](){}_*/'"
PROSE_STOP_WORDS = (
    "the",
    "a",
    "an",
    "and",
    "of",
    "to",
    "in",
    "am",
    "is",
    "are",
    "at",
    "not",
)

# Regex character class fragments: Unicode whitespace plus the four information separators, and U+0000 to U+0020.
_WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_TRIM_CHARS = r"\x00-\x20"


def _escape_regex_chars(characters: Iterable[str]) -> str:
    return "".join(
        rf"\x{{{ord(character):x}}}" for character in sorted(set(characters))
    )


def tokens(text: Column | str, delimiters: str) -> Column:
    """Split text on delimiters and whitespace into an array of non-empty tokens."""
    return F.regexp_extract_all(
        text, F.lit(f"[^{_escape_regex_chars(delimiters)}{_WHITE_SPACE}]++"), 0
    )


def split_and_trim(text: Column | str, delimiters: str) -> Column:
    """Split text on delimiters and line feeds into an array of non-empty tokens, then trim each like `trim_blanks`.

    Trimming within the regex is twice as fast as a separate pass. An all-blank token becomes ``''``.
    """
    seps = _escape_regex_chars(delimiters + "\n")
    pattern = f"(?=[^{seps}])[{_TRIM_CHARS}&&[^{seps}]]*+((?:[^{seps}]*[^{seps}{_TRIM_CHARS}])?)[^{seps}]*+"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def trim_blanks(text: Column | str) -> Column:
    """Strip leading and trailing characters in the range U+0000 to U+0020."""
    return F.btrim(text, F.lit("".join(map(chr, range(0x21)))))


def anagram_signature(word: Column | str) -> Column:
    """Sort the word's characters by code point. Two words share a signature if and only if they are anagrams."""
    return F.array_join(F.sort_array(F.split(word, "")), "")
