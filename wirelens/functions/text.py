"""Column expressions for tagged news text.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters and the space: what a Java-style trim strips from both ends.
_LOW_CHARS = "".join(chr(i) for i in range(0x21))

# ASCII whitespace as Java's \s defines it: space, tab, newline, vertical tab,
# form feed, carriage return.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# English month abbreviations, in calendar order, as they appear in story dates.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

_STORY_DATE = r"^(\d{1,2})-([A-Z]{3})-(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\.(\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_low(c: Column | str) -> Column:
    """Strip every character up to U+0020 from both ends (tabs and newlines too)."""
    return F.btrim(_col(c), F.lit(_LOW_CHARS))


def occurrences(c: Column | str, needle: str) -> Column:
    """Number of non-overlapping occurrences of a literal string."""
    c = _col(c)
    return ((F.length(c) - F.length(F.replace(c, F.lit(needle), F.lit("")))) / len(needle)).cast("int")


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, so CRLF and LF lines read alike."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def between_first(c: Column | str, opener: str, closer: str, strip: bool = True) -> Column:
    """Text between the first ``opener`` and the first ``closer``.

    Null when either marker is missing or the first closer comes before the
    first opener. Matching is exact: case counts, and an opener carrying
    attributes (``<TITLE LANG="en">``) is not an opener.
    """
    c = _col(c)
    a = F.instr(c, opener)
    b = F.instr(c, closer)
    inner = c.substr(a + len(opener), b - a - len(opener))
    value = strip_low(inner) if strip else inner
    return F.when((a > 0) & (b > a), value)


def tag_field(c: Column | str, tag: str) -> Column:
    """Stripped text between the first ``<TAG>`` and the first ``</TAG>``."""
    return between_first(c, f"<{tag}>", f"</{tag}>")


def attribute(c: Column | str, name: str) -> Column:
    """Value of ``NAME="..."`` in the opening tag of a record; null if absent."""
    opener_tag = F.substring_index(_col(c), ">", 1)
    value = F.regexp_extract(opener_tag, rf'\b{name}="([^"]*)"', 1)
    return F.when(opener_tag.rlike(rf'\b{name}="[^"]*"'), value)


def numeric_attribute(c: Column | str, name: str) -> Column:
    """An attribute made of digits only, as BIGINT; null if absent, not digits or out of range."""
    v = attribute(c, name)
    return F.when(v.rlike(r"^[0-9]+\z"), v.try_cast("bigint"))


def codes(c: Column | str, section: str) -> Column:
    """Codes between ``<D>`` and ``</D>`` inside the first ``<SECTION>`` block, in order."""
    block = between_first(c, f"<{section}>", f"</{section}>", strip=False)
    found = F.regexp_extract_all(block, F.lit(r"(?s)<D>(.*?)</D>"), 1)
    return F.coalesce(found, F.array().cast("array<string>"))


def story_time(c: Column | str) -> Column:
    """Parse ``day-MON-year hh:mm:ss.cc`` (already stripped) as a UTC instant.

    The offset is spelled out in the parsed text, so the result does not
    depend on the session time zone. Unreadable text gives null.
    """
    c = _col(c)
    parts = [F.regexp_extract(c, _STORY_DATE, i) for i in range(1, 8)]
    day, mon, year, hh, mi, ss, cc = parts
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), mon)
    text = F.format_string(
        "%s-%02d-%02d %02d:%s:%s.%s+00:00",
        year, month, day.cast("int"), hh.cast("int"), mi, ss, cc,
    )
    return F.when(
        c.rlike(_STORY_DATE) & (month > 0),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSXXX")),
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the UTC-aligned window of ``seconds`` that holds the instant."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(step)) * F.lit(step))


def corpus_clean(c: Column | str) -> Column:
    """Drop ``&lt;`` and then every character but ASCII letters and the space."""
    # The class of ASCII letters takes an eighth of the time of two ranges.
    return F.regexp_replace(F.replace(_col(c), F.lit("&lt;"), F.lit("")), r"[^\p{Alpha} ]+", "")


def corpus_words(c: Column | str) -> Column:
    """Words of one self-contained text: runs of two or more ASCII letters, lower-cased.

    This is the result of deleting ``&lt;`` and all other characters but
    letters and spaces (line breaks glue words), deleting one-letter words,
    collapsing spaces, trimming, lower-casing and splitting on spaces.
    """
    cleaned = F.lower(corpus_clean(c))
    return F.filter(F.split(cleaned, " ", -1), lambda w: F.length(w) >= 2)


def headline_tokens(c: Column | str) -> Column:
    """Headline tokens: lower-case, split on ASCII whitespace, keep ASCII letters.

    A token with no letters becomes ``''`` and stays a token.
    """
    parts = F.split(F.lower(_col(c)), ASCII_WHITESPACE_RUN, -1)
    return F.transform(parts, lambda t: F.regexp_replace(t, r"[^a-z]", ""))


def polarity(score: Column | str) -> Column:
    """``Positive`` above zero, ``Negative`` below, ``Neutral`` otherwise."""
    s = _col(score)
    return F.when(s > 0, "Positive").when(s < 0, "Negative").otherwise("Neutral")
