"""Scalar column expressions: scores, load-date stamps, text clean-up.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schemas import INGEST_COLUMNS

# A number in plain notation with a decimal point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(votes="numVotes", rating="averageRating") -> Column:
    """votes / rating as a decimal, NULL for a NULL operand or a zero rating.

    Decimal division keeps six or more fractional digits, which separates any
    two distinct ratios of one-decimal ratings, so it orders ties exactly where
    a double could not.
    """
    return F.try_divide(_col(votes), _col(rating))


def exact_product(votes="numVotes", rating="averageRating") -> Column:
    """votes x rating as an exact decimal."""
    return _col(votes).cast("decimal(20,0)") * _col(rating)


def ratio_score(votes="numVotes", rating="averageRating", mean="averageNumberOfVotes") -> Column:
    """The catalogue score: votes / rating x mean vote count, as a double.

    A low rating raises the score. NULL when votes or rating is NULL or the
    rating is zero.
    """
    return F.try_divide(_col(votes).cast("double"), _col(rating).cast("double")) * _col(mean)


def rating_weighted_score(votes="numVotes", rating="averageRating", mean="averageNumberOfVotes") -> Column:
    """The alternative score: votes / mean vote count x rating, as a double.

    A high rating raises the score; a zero rating gives 0.
    """
    return F.try_divide(_col(votes).cast("double"), _col(mean)) * _col(rating).cast("double")


def ingest_parts(run_instant) -> tuple[str, str, str]:
    """Zero-padded year, month and day of a run instant.

    Accepts a ``date``, a ``datetime`` or text starting with ``yyyy-MM-dd``
    (for example ``2024-01-15 06:00:00.000``).
    """
    if isinstance(run_instant, _dt.datetime):
        day = run_instant.date()
    elif isinstance(run_instant, _dt.date):
        day = run_instant
    else:
        day = _dt.date.fromisoformat(str(run_instant).strip()[:10])
    return f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}"


def stamp_columns(run_instant) -> dict[str, Column]:
    """IngestYear, IngestMonth and IngestDay of a run instant as constant text columns."""
    return {name: F.lit(part) for name, part in zip(INGEST_COLUMNS, ingest_parts(run_instant))}


def trim_control(c) -> Column:
    """Trim leading and trailing characters up to U+0020 (spaces, tabs, line breaks).

    Spark's ``trim`` removes only spaces, so tabs around a key would survive it.
    """
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def strip_suffix(c, suffix: str) -> Column:
    """Remove ``suffix`` once, only at the very end and taken literally."""
    return F.regexp_replace(_col(c), "\\Q" + suffix + "\\E\\z", "")


def within_tolerance(a, b, tolerance) -> Column:
    """|a - b| <= tolerance, inclusive."""
    return F.abs(_col(a) - _col(b)) <= F.lit(tolerance)


def null_marker(c, marker: str = "\\N") -> Column:
    """NULL where the text equals the null marker, else the text."""
    c = _col(c)
    return F.when(c == F.lit(marker), F.lit(None).cast("string")).otherwise(c)
