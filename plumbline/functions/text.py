"""Text expressions shared by the checks.

Patterns are Java regular expressions as evaluated by ``rlike`` and
``regexp_replace``. ``\\z`` anchors at the very end: Java's ``$`` also matches
before a final line break, which would accept ``'12\\n'`` as an id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, carriage
# return, form feed and vertical tab.
ASCII_WHITESPACE = " \t\n\r\f\x0b"

# Order id shape: 1-7 ASCII digits without a leading zero, optionally a dot
# and 1-5 ASCII digits, and nothing else.
ORDER_ID_PATTERN = r"^[1-9][0-9]{0,6}(\.[0-9]{1,5})?\z"

# Timestamp text shape: 'YYYY-MM-DD HH:MM:SS' with the month 01-12; no
# fraction and no zone.
TIMESTAMP_SHAPE_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Timestamp text layout without any range check on the parts.
TIMESTAMP_LAYOUT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A character that is not an ASCII letter, digit or ASCII white space.
NOT_ASCII_ALNUM_SPACE = r"[^A-Za-z0-9 \t\n\r\f\x0B]"

# A character above U+007F.
NON_ASCII = r"[^\x00-\x7F]"

# A run of separators folded away when spellings are compared.
SEPARATOR_RUN = r"(?U)[\s_\-]+"

# A character that is neither a Unicode letter nor a Unicode digit.
NOT_LETTER_OR_DIGIT = r"[^\p{L}\p{Nd}]"


def plain_text(c: Column) -> Column:
    """Plain decimal text of an integer (a leading minus counts as a character)."""
    return c.cast("string")


def text_length(c: Column) -> Column:
    """Length in Unicode characters as BIGINT."""
    return F.length(c).cast("bigint")


def replace_first(c: Column, literal: str, replacement: str) -> Column:
    """Replace only the first occurrence of ``literal``; NULL stays NULL."""
    pos = F.instr(c, literal)
    return F.when(
        pos > 0, F.overlay(c, F.lit(replacement), pos, F.lit(len(literal)))
    ).otherwise(c)


def replace_all(c: Column, literal: str, replacement: str) -> Column:
    """Replace every occurrence of a single character."""
    return F.translate(c, literal, replacement)


def strip_ascii_whitespace(c: Column) -> Column:
    """Trim ASCII white space from both ends."""
    return F.btrim(c, F.lit(ASCII_WHITESPACE))


def fold_spelling(c: Column) -> Column:
    """Lower-case, fold every run of '_', '-' and white space into one space, trim."""
    return F.btrim(F.regexp_replace(F.lower(c), SEPARATOR_RUN, " "), F.lit(" "))


def letters_and_digits(c: Column) -> Column:
    """Lower-cased value with every non-letter, non-digit character removed."""
    return F.regexp_replace(F.lower(c), NOT_LETTER_OR_DIGIT, "")


def light_normalize(c: Column) -> Column:
    """Lower-case and turn every '_' and '-' into a space."""
    return F.translate(F.lower(c), "_-", "  ")
