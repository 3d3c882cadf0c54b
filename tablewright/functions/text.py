"""Normalize and compare manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control, format and separator characters other than the ASCII space. The two explicit ranges
# cover format characters that are newer than Java 17's Unicode tables.
INVISIBLE_CHARACTER_PATTERN = (
    r"[\p{Cc}\p{Cf}\p{Z}\x{890}-\x{891}\x{13439}-\x{1343F}&&[^ ]]"
)
# Homoglyphs: letters that look identical in the Latin and Cyrillic scripts.
_LATIN_LOOK_ALIKES = "ABCEHKMOPTXaceopxy"
_CYRILLIC_LOOK_ALIKES = "АВСЕНКМОРТХасеорху"


def trim_text(text: Column | str, also: str = "") -> Column:
    """Trim ASCII spaces from both ends; tabs and non-breaking spaces are kept unless listed in ``also``."""
    return F.btrim(text, F.lit(" " + also)) if also else F.trim(text)


def match_key(text: Column | str, case_sensitive: bool = False) -> Column:
    """Normalize a name for matching by trimming and, by default, lowercasing it."""
    return trim_text(text) if case_sensitive else F.lower(trim_text(text))


def squeeze_spaces(text: Column | str) -> Column:
    """Collapse each run of tabs and Unicode spaces into a single ASCII space."""
    return F.regexp_replace(text, r"[\t\p{Zs}]+", " ")


def words(text: Column | str) -> Column:
    """Tokenize text into distinct case-folded words. Null yields an empty array."""
    case_folded = F.lower(F.upper(F.coalesce(text, F.lit(""))))
    return F.array_distinct(
        F.regexp_extract_all(case_folded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def has_homoglyph(text: Column | str) -> Column:
    """Check whether any word mixes Latin and Cyrillic, with only homoglyphs from its minority script."""

    def is_homoglyph_minority(
        letters: Column, homoglyphs: str, other_letters: Column
    ) -> Column:
        return F.length(letters).between(1, F.length(other_letters)) & (
            F.translate(letters, homoglyphs, "") == ""
        )

    def is_confusable(word: Column) -> Column:
        latin, cyrillic = (
            F.regexp_replace(word, rf"\P{{Is{script}}}", "")
            for script in ("Latin", "Cyrillic")
        )
        return is_homoglyph_minority(
            latin, _LATIN_LOOK_ALIKES, cyrillic
        ) | is_homoglyph_minority(cyrillic, _CYRILLIC_LOOK_ALIKES, latin)

    return F.exists(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0), is_confusable
    )


def compact_key(text: Column) -> Column:
    """Build a compact binary key for equality comparisons to reduce shuffle size.

    Text under 32 bytes is kept as is and longer text is replaced by its 32-byte SHA-256 digest, so
    raw and hashed keys cannot collide.
    """
    return F.when(F.octet_length(text) < 32, text.cast("binary")).otherwise(
        F.unhex(F.sha2(text, 256))
    )
