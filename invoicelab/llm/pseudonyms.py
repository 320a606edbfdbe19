"""Pseudonyms for personal numbers, dates, addresses and secrets in running text.

Values that pass their own check (Luhn digit, IBAN remainder, octet range,
calendar date, ...) are replaced by other values of the same format. The
replacement is a keyed Feistel permutation of the format's values, so equal
values get equal pseudonyms in every document and different values different
ones, without any table of names.
"""

from __future__ import annotations

import datetime
import re
import secrets
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.llm.tables import read_corpus_table

#: Session setting with the secret key. Without it every run draws its own, so links hold within a run only.
KEY_SETTING = "spark.invoicelab.pseudonymKey"
#: Days that dates are permuted within: those that could also be a month, and the others.
_DAYS = [datetime.date.fromordinal(n) for n in range(datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal())]
DAYS = [d for d in _DAYS if d.day <= 12], [d for d in _DAYS if d.day > 12]
HEX = "0123456789abcdef"
#: Codes of countries with two digits; 1 and 7 have one, all others three.
TWO_DIGIT_CODES = {20, 27, *range(30, 35), 36, 39, 40, 41, *range(43, 50), *range(51, 59), *range(60, 67), 81, 82, 84, 86, *range(90, 96), 98}

#: Letters, digits, accents and the marks allowed in the local part of a mail address.
MAIL = re.compile(r"(?<![\w.+%\u0300-\u036f-])([\w.+%\u0300-\u036f-]++)(@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})")
SECRET = re.compile(r"""(?i)\b((?:token|secret|password|passwd|api_?key|access_?key)["']?\s*[:=]\s*["'])([^"'\s]{8,})(?=["'])""")
IBAN = re.compile(r"([A-Z]{2})(\d{2})((?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b")
#: Where a value may begin: an IBAN's country, or a number of four digits (the shortest internet address) or more, whatever stands before and behind.
START = re.compile(r"\b[A-Z]{2}\d{2}(?= ?[A-Z0-9]{4})|(?<!\w)[+(]?\d(?=(?:[ ./()-]{0,2}\d){3})")
#: Dotted values do not begin inside a longer dotted number.
WHOLE = r"(?!(?<=\d\.)\d+\.)"
ADDRESS = re.compile(WHOLE + r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})(?!\w|\.\d)")
SOCIAL = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?!\w)")
CARD = re.compile(r"(?:(?<!\d\.)\d{13,19}(?!\.\d)|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5})(?!\w)")
#: A time may follow a date directly, as in 2024-05-06T12:30.
DAY_END = r"(?:(?!\w)|(?=[Tt_]\d))"
YEAR_FIRST = re.compile(WHOLE + r"(?P<year>\d{4})(?P<mark>[-/.])(?P<a>\d{1,2})(?P=mark)(?P<b>\d{1,2})" + DAY_END)
YEAR_LAST = re.compile(WHOLE + r"(?P<a>\d{1,2})(?P<mark>[-/.])(?P<b>\d{1,2})(?P=mark)(?P<year>\d{4})" + DAY_END)
#: Digits after the country's code where all numbers have the same length, so a number that follows is not taken for a part.
NATIONAL = {1: 10, 7: 10, 27: 9, 31: 9, 33: 9, 34: 9, 41: 9, 44: 10, 45: 8, 47: 8, 48: 9, 52: 10, 61: 9, 65: 8, 91: 10, 351: 9}
#: What follows a phone number of unknown length but is none of it: a date, a card, a time or amount, or a single digit.
OTHER = r"(?! (?:\d{4}[-/.]\d\d?[-/.]\d|\d\d?[-/.]\d\d?[-/.]\d{4}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d|\d{13}|\d\d?[:/.]\d\d(?!\w|[/.]\d)|\d(?![ ./()-]{0,2}\d)))"
PHONE = re.compile(
    r"(?:\+(?:"
    + "|".join(rf"{code}(?: ?\(0\))?(?:[ ./()-]{{0,2}}\d){{{n}}}(?!\w)" for code, n in NATIONAL.items())
    + rf"|\d(?:{OTHER}[ ./()-]{{0,2}}\d){{9,14}})"
    + rf"|{WHOLE}(?:1[ .-])?\(?\d{{3}}\)?[ .-]\d{{3}}[ .-]\d{{4}})(?:(?!\w)|(?=x\d))"
)


@lru_cache(10_000)
def alphabet_of(letter: str) -> str:
    """What a letter or digit may be replaced by: those of its kind (small, capital, other, digit) near it in Unicode."""
    kind = lambda c: (c.isalpha(), c.islower(), c.isupper())
    place = ord(letter)
    for size in (64, 1024):
        near = [chr(c) for c in range(place & -size, (place & -size) + size)]
        found = "".join(c for c in near if c.isalnum() and c.isascii() == letter.isascii() and kind(c) == kind(letter))
        if len(found) > 1:
            return found
    return letter


class Feistel:
    """Keyed permutations of whole numbers and of strings within their format."""

    def __init__(self, key: bytes, rounds: int = 8) -> None:
        self.key, self.rounds = blake2b(key, digest_size=32).digest(), rounds
        self.text = lru_cache(50_000)(self._text)

    def pair(self, left: int, right: int, lefts: int, rights: int, kind: str) -> tuple[int, int]:
        """Permute the pairs of a number below ``lefts`` and one below ``rights``."""
        for turn in range(self.rounds):
            held, size = (right, lefts) if turn % 2 == 0 else (left, rights)
            digest = blake2b(f"{kind}|{lefts}|{rights}|{turn}|{held}".encode(), key=self.key, digest_size=16 + size.bit_length() // 8)
            add = int.from_bytes(digest.digest(), "big")
            if turn % 2 == 0:
                left = (left + add) % lefts
            else:
                right = (right + add) % rights
        return left, right

    def below(self, value: int, size: int, kind: str) -> int:
        """Permute the numbers below ``size``: permute a slightly larger square until a value below it comes."""
        side = int(size**0.5) + 1
        while True:
            left, right = self.pair(*divmod(value, side), side, side, kind)
            value = left * side + right
            if value < size:
                return value

    def _text(self, text: str, kind: str) -> str:
        """Permute the digits and letters of a text, each within its own alphabet; other characters stay."""
        places = [(i, c) for i, c in enumerate(text) if c.isalnum()]
        alphabets = [HEX if kind == "hex" else alphabet_of(c) for _, c in places]
        out = list(text)
        for start in range(0, len(places), 100):  # so long values need no huge numbers
            part, letters = places[start : start + 100], alphabets[start : start + 100]
            half = (len(part) + 1) // 2
            sizes, values = [1, 1], [0, 0]
            for k, ((_, c), alphabet) in enumerate(zip(part, letters, strict=True)):
                side = k >= half
                values[side] = values[side] * len(alphabet) + alphabet.index(c)
                sizes[side] *= len(alphabet)
            values = list(self.pair(*values, *sizes, f"{kind}{start}"))
            for k in reversed(range(len(part))):
                values[k >= half], digit = divmod(values[k >= half], len(letters[k]))
                out[part[k][0]] = letters[k][digit]
        return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` on a payment card."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02d}"


def _refill(shape: str, letters: str) -> str:
    """``shape`` with its letters and digits replaced one by one."""
    rest = iter(letters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _date(feistel: Feistel, text: str, match: re.Match) -> str:
    """Another day in the same layout; the text itself if it is no day of the calendar.

    With the year last, the day comes first unless only month-first gives a
    date. Days up to the 12th become such days and later ones later ones, so a
    pseudonym is read in the same order as the date, and different days never
    get the same one.
    """
    year, a, b = int(match["year"]), int(match["a"]), int(match["b"])
    month_first = match.re is YEAR_FIRST or b > 12
    month, day = (a, b) if month_first else (b, a)
    try:
        place = bisect_left(DAYS[day > 12], datetime.date(year, month, day))
    except ValueError:
        return text
    days = DAYS[day > 12]
    if not days[0].year <= year <= days[-1].year:
        return text
    new = days[feistel.below(place, len(days), f"date{day > 12}")]
    width = min(len(match["a"]), len(match["b"]))
    pair = f"{new.month:0{width}d}", f"{new.day:0{width}d}"
    ordered = pair if month_first else pair[::-1]
    return match["mark"].join([f"{new.year}", *ordered] if match.re is YEAR_FIRST else [*ordered, f"{new.year}"])


def _phone(feistel: Feistel, number: str) -> str:
    """Another number of the same country; a zero in brackets after the country's code stays."""
    shape = number.replace("(0)", "(\0)")
    digits = re.sub(r"\D", "", shape)
    if number.startswith("+"):
        kept = 1 if digits[0] in "17" else 2 if int(digits[:2]) in TWO_DIGIT_CODES else 3
    else:
        kept = len(digits) - 10  # a 1 before the area code
    return _refill(shape, digits[:kept] + feistel.text(digits[kept:], "phone")).replace("\0", "0")


def _iban(feistel: Feistel, match: re.Match) -> str | None:
    """The pseudonym of the longest whole words of ``match`` that are an IBAN; short words after it can look like its end."""
    for end in [m.start() for m in re.finditer(r"(?<=\w)\b", match[3])][::-1]:
        shape = match[3][:end]
        account = shape.replace(" ", "")
        if len(account) >= 11 and iban_check(match[1], account) == match[2]:
            new = feistel.text(account, f"iban{match[1]}")
            return match[1] + iban_check(match[1], new) + _refill(shape, new)
    return None


def _value_at(feistel: Feistel, text: str, place: int) -> tuple[str, str, int] | None:
    """Kind, pseudonym and end of the value that begins at ``place``; None if it passes no format's check."""
    if match := IBAN.match(text, place):
        new = _iban(feistel, match)
        return new and ("iban", new, place + len(new))
    if match := YEAR_FIRST.match(text, place) or YEAR_LAST.match(text, place):
        new = _date(feistel, match[0], match)
        if new != match[0]:
            return "date", new, match.end()
    if match := ADDRESS.match(text, place):
        octets = [int(x) for x in match.groups()]
        if max(octets) <= 255:
            return "address", ".".join(map(str, feistel.below(int.from_bytes(bytes(octets), "big"), 1 << 32, "address").to_bytes(4, "big"))), match.end()
    if match := CARD.match(text, place):
        digits = re.sub(r"\D", "", match[0])
        if luhn_digit(digits[:-1]) == digits[-1]:
            payload = feistel.text(digits[:-1], "card")
            return "card", _refill(match[0], payload + luhn_digit(payload)), match.end()
    if match := SOCIAL.match(text, place):
        new = match[0]
        while True:
            new = _refill(new, feistel.text(re.sub(r"\D", "", new), "social"))
            if SOCIAL.fullmatch(new):
                return "social", new, match.end()
    if match := PHONE.match(text, place):
        return "phone", _phone(feistel, match[0]), match.end()
    return None


def _replace_values(feistel: Feistel, found: Callable[[str], None], text: str) -> str:
    """``text`` with a pseudonym for each IBAN and number of a known format, tried wherever one may begin."""
    parts, done, start = [], 0, START.search(text)
    while start:
        after = start.start() + 1
        if value := _value_at(feistel, text, start.start()):
            kind, new, after = value
            found(kind)
            parts += text[done : start.start()], new
            done = after
        start = START.search(text, after)
    return "".join([*parts, text[done:]])


def pseudonymize(text: str, feistel: Feistel) -> tuple[str, dict[str, int]]:
    """A text with its personal values replaced, and how many of each kind there were."""
    kinds: dict[str, int] = {}

    def found(kind: str) -> None:
        kinds[kind] = kinds.get(kind, 0) + 1

    def mail(match: re.Match) -> str:
        found("mail")
        return feistel.text(match[1], "mail") + match[2]

    def secret(match: re.Match) -> str:
        found("secret")
        return match[1] + feistel.text(match[2], "hex" if set(match[2]) <= set(HEX) else "secret")

    if "@" in text:
        text = MAIL.sub(mail, text)
    if '"' in text or "'" in text:
        text = SECRET.sub(secret, text)
    if any(d in text for d in "0123456789"):
        text = _replace_values(feistel, found, text)
    return text, kinds


def with_pseudonyms(docs: DataFrame, key: bytes | None = None, text_col: str = "text", found_col: str | None = None) -> DataFrame:
    """``docs`` with every personal value in ``text_col`` replaced by a pseudonym of the same format.

    Covers payment cards, IBANs, social security and phone numbers, internet
    and mail addresses (their local part), dates, and quoted tokens, keys and
    passwords. Numbers that fail their format's check stay, and so do phone
    numbers without a country's code that are not written as in North America,
    internet addresses of version 6 and secrets without quotes. With ``found_col``
    a map of replaced values by kind is added (it replaces a column of that
    name). Rows, order of columns and other columns stay; null texts stay null
    and empty ones empty. ``key`` defaults to the session setting
    ``spark.invoicelab.pseudonymKey``.
    """
    setting = docs.sparkSession.conf.get(KEY_SETTING, None)
    key = key or (setting.encode() if setting else secrets.token_bytes(32))
    made: list[Feistel] = []

    @F.pandas_udf("text string, found map<string,int>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(Feistel(key))
        out = [(None, None) if t is None else pseudonymize(t, made[0]) for t in texts]
        return pd.DataFrame(out, columns=["text", "found"])

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    both = docs.select(row.alias("row"), replace(F.col(f"`{text_col}`")).alias("new"))
    columns = [(F.col("new.text") if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != found_col]
    return both.select(*columns, *([F.col("new.found").alias(found_col)] if found_col else []))


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, pseudonymized text and replaced values by kind of every document."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(docs, found_col="found")
