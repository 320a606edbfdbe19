"""Pseudonyms: valid, of the same format, linked across texts, and only for values that pass their check."""

from __future__ import annotations

import datetime
import re
from itertools import product

import pytest

from invoicelab.llm.pseudonyms import Feistel, alphabet_of, iban_check, luhn_digit, pseudonymize, with_pseudonyms

FEISTEL = Feistel(b"a key made up for this test")


def test_permutations_are_one_to_one():
    assert sorted(FEISTEL.below(i, 1000, "t") for i in range(1000)) == list(range(1000))
    codes = ["".join(c) for c in product("0123456789", repeat=3)]
    assert sorted(FEISTEL.text(c, "t") for c in codes) == codes


# All values below are made up for the test.
@pytest.mark.parametrize(
    "value, kind, shape",
    [
        ("4111 1111 1111 1111", "card", r"\d{4} \d{4} \d{4} \d{4}"),
        ("192.168.10.77", "address", r"\d+\.\d+\.\d+\.\d+"),
        ("+1 (743) 555-3824", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
        ("219-09-9999", "social", r"\d{3}-\d{2}-\d{4}"),
        ("1984-02-29", "date", r"\d{4}-\d{2}-\d{2}"),
        ("31.12.1999", "date", r"\d{2}\.\d{2}\.\d{4}"),
        ("ann.lee7@mail.example.com", "mail", r"[a-z]{3}\.[a-z]{3}\d@mail\.example\.com"),
        ("GB82 WEST 1234 5698 7654 32", "iban", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d"),
    ],
)
def test_values_keep_their_format_and_link(value, kind, shape):
    first, found = pseudonymize(f"It was {value}, yes", FEISTEL)
    new = first.removeprefix("It was ").removesuffix(", yes")
    assert found == {kind: 1} and re.fullmatch(shape, new) and new != value
    assert pseudonymize(f"again {value}", FEISTEL)[0] == f"again {new}"
    if kind == "card":
        digits = new.replace(" ", "")
        assert luhn_digit(digits[:-1]) == digits[-1]
    if kind == "iban":
        assert iban_check("GB", new[4:].replace(" ", "")) == new[2:4]


@pytest.mark.parametrize("text", ["4111111111111112", "300.1.2.3", "1999-02-30", "order 12345", "000-12-3456", "plain words", ""])
def test_values_that_fail_their_check_stay(text):
    assert pseudonymize(text, FEISTEL) == (text, {})


# All values below are made up for the test.
@pytest.mark.parametrize(
    "value, kind",
    [
        ("4111 1111 1111 1111", "card"),
        ("4111111111111111", "card"),
        ("192.168.10.77", "address"),
        ("555-123-4567", "phone"),
        ("+1 (743) 555-3824", "phone"),
        ("+49 30 12345678", "phone"),
        ("219-09-9999", "social"),
        ("2024-05-06", "date"),
        ("31.12.1999", "date"),
        ("GB82 WEST 1234 5698 7654 32", "iban"),
        ("BE68 5390 0754 7034", "iban"),
    ],
)
def test_values_beside_other_numbers_are_found(value, kind):
    new = pseudonymize(value, FEISTEL)[0]
    assert new != value
    for before, after in [("", " 05/27"), ("1. ", ""), ("", " 2 times"), ("", " 12:30"), ("7 ", " 8"), ("12, ", ", 13"), ("3/4 ", " EUR"), ("", " 17.50 EUR")]:
        assert pseudonymize(f"{before}{value}{after}", FEISTEL) == (f"{before}{new}{after}", {kind: 1})
    both, found = pseudonymize(f"{value} 2001-02-03 {value}", FEISTEL)
    assert both.startswith(f"{new} ") and both.endswith(f" {new}") and "2001-02-03" not in both and sum(found.values()) == 3


@pytest.mark.parametrize("value", ["10.0.0.1", "8.8.8.8", "10.1.2.3"])
def test_short_internet_addresses_are_found(value):
    new, found = pseudonymize(f"from {value}.", FEISTEL)
    assert found == {"address": 1} and value not in new and re.fullmatch(r"from \d+\.\d+\.\d+\.\d+\.", new)


def test_time_may_follow_a_date_directly():
    new = pseudonymize("2024-05-06", FEISTEL)[0]
    assert pseudonymize("2024-05-06T12:30", FEISTEL) == (f"{new}T12:30", {"date": 1})


def test_quoted_secrets_are_hidden():
    assert "deadbeef12345678" not in pseudonymize('token = "deadbeef12345678"', FEISTEL)[0]  # made up


def test_odd_rows_keep_their_columns(odd_docs, no_docs):
    new = with_pseudonyms(odd_docs, b"k", found_col="same")
    assert new.columns == [c for c in odd_docs.columns if c != "same"] + ["same"]
    assert sorted(map(str, [r.text for r in new.collect()])) == sorted(map(str, [r.text for r in odd_docs.collect()]))
    assert with_pseudonyms(no_docs, b"k").count() == 0


def test_different_days_never_share_a_pseudonym():
    days = [datetime.date(1999, 12, 1) + datetime.timedelta(n) for n in range(1200)]
    for layouts in (("%d/%m/%Y", "%m/%d/%Y"), ("%Y-%m-%d",)):
        written = {d.strftime(layout) for d in days for layout in layouts}
        assert len({pseudonymize(w, FEISTEL)[0] for w in written}) == len(written)
    # A day that can be read in one order only is the same day in every layout.
    new = {pseudonymize(w, FEISTEL)[0] for w in ("02/28/2000", "28/02/2000", "2000-02-28")}
    assert len({tuple(sorted(re.findall(r"\d+", n))) for n in new}) == 1
    assert re.fullmatch(r"[1-9]\d?/[1-9]\d?/\d{4}", pseudonymize("5/6/2024", FEISTEL)[0])


# The numbers and addresses below are made up for the test.
@pytest.mark.parametrize("number, kept", [("+33 6 12 34 56 78", "+33 "), ("+45 12 34 56 78", "+45 "), ("+351 912 345 678", "+351 "), ("+1 (743) 555-3824", "+1 ("), ("+44 (0) 20 7946 0958", "+44 (0) ")])
def test_phone_numbers_keep_their_country(number, kept):
    new, found = pseudonymize(number, FEISTEL)
    assert found == {"phone": 1} and new.startswith(kept) and new != number and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number)


@pytest.mark.parametrize("name", ["иван", "josé", "jose\u0301", "王小明", "Ωmega"])
def test_letters_of_any_script_are_replaced_in_mail_names(name):
    new, found = pseudonymize(f"to {name}@example.org", FEISTEL)
    assert found == {"mail": 1} and new.endswith("@example.org") and len(new) == len(name) + 15
    assert sum(a == b for a, b in zip(name, new[3:])) <= len(name) / 2


def test_replacing_is_one_to_one_against_all_values_of_a_format():
    codes = [f"{a}{b}" for a in "éèà" for b in alphabet_of("é")]
    assert len({FEISTEL.text(c, "mail") for c in codes}) == len(codes)
