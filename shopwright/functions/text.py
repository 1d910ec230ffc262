"""Text normalization for matching and model training."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from shopwright.functions.sql import literal

# Portuguese accented letters and their unaccented equivalents.
_ACCENTED_CHARS = "áàâãçéêíóôõúü"
_UNACCENTED_CHARS = "aaaaceeiooouu"

_COMBINING_MARK_PATTERN = r"\p{M}"
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def normalize_email(email: str) -> str:
    """Trim spaces from an email address and lowercase its ASCII letters. Return null if blank."""
    return f"nullif({ascii_lower(f'trim({email})')}, '')"


def extract_digits(text: str) -> str:
    """Extract the ASCII digits from text, returning null if there are none."""
    return f"nullif(regexp_replace({text}, '[^0-9]', ''), '')"


def distinct_words(text: str) -> str:
    """Return the distinct words in the full text after case and accent folding."""
    stripped = (
        f"regexp_replace(lower(upper({text})), {literal(_COMBINING_MARK_PATTERN)}, '')"
    )
    normalized = f"translate({stripped}, '{_ACCENTED_CHARS}', '{_UNACCENTED_CHARS}')"
    return (
        f"array_distinct(regexp_extract_all({normalized}, {literal(_WORD_PATTERN)}, 0))"
    )
