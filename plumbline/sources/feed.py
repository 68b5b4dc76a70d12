"""Parser of the text order export into typed order rows.

Every field is trimmed of ASCII white space; empty text and 'NULL' (any
case) become NULL. A field that is still non-NULL must parse by its type or
the row is rejected, with every failing field named. Parsing is one
projection of built-in expressions, so it runs inside whole-stage code
generation on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.text import strip_ascii_whitespace
from plumbline.sources.tables import ORDER_FIELDS

FEED_KEY = ["file_name", "row_no"]
FEED_META = ["file_name", "row_no", "received_at"]

# Text spellings of booleans accepted by the parser, compared case-insensitively.
TRUE_WORDS = ("true", "t", "1", "yes")
FALSE_WORDS = ("false", "f", "0", "no")

# Integer text: optional minus sign, then ASCII digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Timestamp text: 'YYYY-MM-DD HH:MM:SS', optionally '.' and 1-6 digits.
FEED_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def cleaned(c: Column) -> Column:
    """Trimmed text; empty or 'NULL' (any case) becomes NULL."""
    v = strip_ascii_whitespace(c)
    return F.when((v == "") | (F.upper(v) == "NULL"), F.lit(None).cast("string")).otherwise(v)


def parse_value(v: Column, dtype: str) -> Column:
    """Typed value of cleaned text ``v``; NULL when it does not parse."""
    if dtype == "string":
        return v
    if dtype in ("bigint", "int"):
        return F.when(v.rlike(INTEGER_PATTERN), v.try_cast(dtype))
    if dtype == "boolean":
        lv = F.lower(v)
        return F.when(lv.isin(*TRUE_WORDS), F.lit(True)).when(lv.isin(*FALSE_WORDS), F.lit(False))
    if dtype == "timestamp_ntz":
        return F.when(v.rlike(FEED_TIMESTAMP_PATTERN), v.try_cast("timestamp_ntz"))
    raise ValueError(f"no parser for {dtype}")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed fields plus ``bad_fields`` (sorted names of fields that fail; empty when accepted).

    Raw text columns are kept under ``raw_<field>`` for the quarantine.
    """
    cols, bad = [], []
    for name, dtype in ORDER_FIELDS:
        v = cleaned(F.col(name))
        typed = parse_value(v, dtype.simpleString())
        cols.append(typed.alias(name))
        bad.append((name, v.isNotNull() & typed.isNull()))
    bad_fields = F.array_compact(F.array(*[F.when(b, F.lit(n)) for n, b in sorted(bad)]))
    raw = [F.col(n).alias(f"raw_{n}") for n, _ in ORDER_FIELDS]
    return feed.select(*FEED_META, *cols, bad_fields.alias("bad_fields"), *raw)


def distinct_file_rows(feed: DataFrame) -> DataFrame:
    """One row per (file_name, row_no); rows sharing that key are copies."""
    return feed.dropDuplicates(FEED_KEY)


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows with no failing field, as typed order rows with their file position."""
    return parsed.where(F.size("bad_fields") == 0).select(*FEED_META, *[n for n, _ in ORDER_FIELDS])


def rejected(parsed: DataFrame) -> DataFrame:
    """Rows with a failing field: position, failing fields and the raw text."""
    return parsed.where(F.size("bad_fields") > 0).select(
        *FEED_META, "bad_fields", *[F.col(f"raw_{n}").alias(n) for n, _ in ORDER_FIELDS]
    )
