"""Delivery-line parsing against a direct Python statement of the rules, on random dirty lines."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.plans import deliveries
from marquee.sources import deliveries as landed

AT = dt.datetime(2024, 1, 2, 5, 0, 0)
NAME = "title.ratings.2024-01-01.s000.tsv"

# Made-up field values: clean numbers plus the kinds of dirt delivery files carry.
field = st.sampled_from([
    "tt1", '"tt2', "", "\\N", "7.4", "7,4", "10", "0.0", "1.2k", "2147483647", "2147483648", "-3", "+5",
    "1e3", " 12", "abc", ".5", "5.", "99999999999999999999",
])
line = st.one_of(
    st.lists(field, min_size=0, max_size=5).map(lambda fs: "\t".join(fs)),
    st.lists(field, min_size=3, max_size=3).map(lambda fs: "\t".join(fs) + "\r"),
)


def _value(text):
    return None if text in ("\\N", "") else text


def _decimal(text):
    text = _value(text)
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    return Decimal(text)


def _int(text):
    text = _value(text)
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    n = int(text)
    return n if -2**31 <= n < 2**31 else None


def _reason(fields):
    if len(fields) != 3:
        return "field_count"
    if fields[1] != "\\N" and not re.fullmatch(r"[0-9]+(\.[0-9])?", fields[1]):
        return "bad_rating"
    if fields[2] != "\\N" and not (re.fullmatch(r"[0-9]+", fields[2]) and int(fields[2]) <= 2**31 - 1):
        return "bad_votes"
    return None


def _normalized(rows):
    return sorted(((t, None if a is None else a.normalize(), v) for t, a, v in rows), key=repr)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=25))
def test_parse_and_quarantine_follow_the_rules(spark, lines):
    rows = [(NAME, AT, 1, "tconst\taverageRating\tnumVotes")] + [(NAME, AT, i + 2, text) for i, text in enumerate(lines)]
    frame = spark.createDataFrame(rows, landed.LINES_SCHEMA)
    expected_rows, expected_reasons = [], {}
    for i, text in enumerate(lines):
        body = text[:-1] if text.endswith("\r") else text
        if body == "":
            continue
        fields = body.split("\t")
        padded = fields + [None] * (3 - len(fields))
        expected_rows.append((
            None if padded[0] is None else _value(padded[0]),
            None if padded[1] is None else _decimal(padded[1]),
            None if padded[2] is None else _int(padded[2]),
        ))
        reason = _reason(fields)
        if reason:
            expected_reasons[i + 2] = reason
    got = [(r.tconst, r.averageRating, r.numVotes) for r in deliveries.parse_ratings_deliveries(frame).collect()]
    assert _normalized(got) == _normalized(expected_rows)
    reasons = {r.line_no: r.reason for r in deliveries.quarantine_malformed_lines(frame).collect()}
    assert reasons == expected_reasons
