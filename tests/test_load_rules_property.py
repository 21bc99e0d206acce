"""The JSON load rules, checked against a plain-Python model on random values."""

import json
import struct
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from playstar.sources import event_log
from tests import fixtures as fx

INT_RANGE = (-(2**31), 2**31 - 1)


def number_texts():
    whole = st.integers(min_value=-(2**40), max_value=2**40)
    fractional = st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False, allow_infinity=False)
    plain = st.one_of(whole.map(str), fractional.map(str), whole.map(lambda i: f"{i}.0"), whole.map(lambda i: f"{i}E0"))
    padded = plain.map(lambda s: f"  {s} ")
    junk = st.sampled_from(
        ["", "   ", "abc", "n/a", "1,5", "0x10", "NaN", "--1", "1e", "true", "1.0000000000000000000001", "7.000000000000000000000"]
    )
    return st.one_of(plain, padded, junk)


def json_value():
    """A made-up JSON value for a numeric field: a bare number, a quoted text, null or absent."""
    bare = st.one_of(st.integers(min_value=-(2**40), max_value=2**40), st.integers(-999, 999).map(lambda i: i + 0.5))
    return st.one_of(bare.map(lambda v: ("bare", v)), number_texts().map(lambda t: ("quoted", t)), st.just(("null", None)), st.just(("absent", None)))


def model_int(kind, value):
    """(accepted, value) under the rules for an int column."""
    if kind in ("null", "absent"):
        return True, None
    text = str(value) if kind == "bare" else value
    if kind == "quoted" and text.strip() == "":
        return True, None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return False, None
    if not d.is_finite() or d != d.to_integral_value() or not INT_RANGE[0] <= d <= INT_RANGE[1]:
        return False, None
    return True, int(d)


@settings(max_examples=3, deadline=None)
@given(st.lists(json_value(), min_size=150, max_size=150))
def test_int_column_follows_the_rules(spark, values):
    lines = []
    for kind, value in values:
        fields = {"ts": 1}
        if kind != "absent":
            fields["userId"] = value
        lines.append(json.dumps(fields))
    judged = event_log.judge_lines(fx.log_lines_df(spark, lines), fx.PATHS)
    got = {r["line_no"]: (r["reason"] is None, r["userId"]) for r in judged.collect()}
    for i, (kind, value) in enumerate(values, start=1):
        accepted, expected = model_int(kind, value)
        assert got[i][0] == accepted, (kind, value, got[i])
        if accepted:
            assert got[i][1] == expected, (kind, value, got[i])


def model_float(kind, value):
    """(accepted, value) under the rules for a float column."""
    if kind in ("null", "absent"):
        return True, None
    text = str(value) if kind == "bare" else value
    if kind == "quoted" and text.strip() == "":
        return True, None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return False, None
    if not d.is_finite() or abs(d) >= Decimal(2) ** 128:
        return False, None
    return True, float(d)


@settings(max_examples=3, deadline=None)
@given(
    st.lists(json_value(), min_size=100, max_size=100),
    st.lists(st.text(min_size=0, max_size=40), min_size=100, max_size=100),
)
def test_float_and_width_rules(spark, values, genders):
    lines = []
    for (kind, value), gender in zip(values, genders):
        fields = {"ts": 1, "gender": gender}
        if kind != "absent":
            fields["length"] = value
        lines.append(json.dumps(fields))
    judged = event_log.judge_lines(fx.log_lines_df(spark, lines), fx.PATHS)
    got = {r["line_no"]: (r["reason"], r["length"], r["gender"]) for r in judged.collect()}
    for i, ((kind, value), gender) in enumerate(zip(values, genders), start=1):
        reason, length, stored_gender = got[i]
        float_ok, expected = model_float(kind, value)
        wide = len(gender.encode("utf-8")) > 64
        assert (reason is None) == (float_ok and not wide), (kind, value, gender, reason)
        if reason is None:
            assert stored_gender == gender
            if expected is not None:
                # Stored as a 32-bit float.
                assert length == struct.unpack("f", struct.pack("f", expected))[0], (value, length)
            else:
                assert length is None
