"""String expressions: display names and collation-style folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, exactly as stored; null if either is null.

    ``concat`` is null-propagating, unlike ``concat_ws``, which skips nulls.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def fold_case_accents(text: Column | str) -> Column:
    """A grouping key that equates strings differing only in letter case or accents.

    Uses Spark's ICU collation ``UNICODE_CI_AI`` (case- and accent-insensitive,
    also equating precomposed and decomposed accents); spaces still count.
    Grouping by a collated string is done inside the JVM with no Python.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.collate(text, "UNICODE_CI_AI")
