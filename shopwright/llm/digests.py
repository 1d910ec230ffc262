"""SQL expressions for hashing operator output in formats that other tools can reproduce."""

from __future__ import annotations

# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(expression: str) -> str:
    """Build a SQL expression for the uppercase Base32 SHA-1 digest used by web archives.

    Each group of ten hex digits is encoded as eight Base32 digits.
    """
    hex_groups = f"regexp_extract_all(sha1({expression}), '.{{10}}', 0)"
    digits = f"array_join(transform({hex_groups}, hex -> lpad(conv(hex, 16, 32), 8, '0')), '')"
    return f"translate({digits}, '{_CONV_DIGITS}', '{_BASE32_DIGITS}')"
