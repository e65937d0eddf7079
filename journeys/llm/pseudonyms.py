"""Format-preserving pseudonyms for personal data.

Personal values are found by pattern and then validated: payment cards by
their check digit, IBANs by theirs, dates by the calendar, and so on. Each is replaced
by another value of the same format, picked by a keyed Feistel permutation of
all values of that format. Equal values thus get equal pseudonyms in every document,
different values get different ones, and nobody without the key can tell which
is which. Lengths and separators stay.

Text in which nothing is found stays as it is.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from hashlib import blake2b
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
#: Characters that a pseudonym swaps among themselves. All others stay.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
HEX = "0123456789abcdef"
#: Dates are permuted within these years.
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
#: Characters permuted together; longer values are cut into such blocks.
BLOCK = 48

KINDS = {
    "secret": r"""(?i:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key)["']?\s{0,3}[:=]\s{0,3}["']?[\w+/.=-]{8,}"""
    r"|\b(?:AKIA[0-9A-Z]{16}|gh[opsru]_\w{36}|sk-[\w-]{20,}|xox[abprs]-[\w-]{10,})\b",
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}\b",
    "iban": r"\b(?:[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[a-z]{2}\d{2}[a-z0-9]{11,30})\b",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}[/.-]\d{1,2}[/.-]\d{1,2}|\d{1,2}[/.-]\d{1,2}[/.-]\d{4})(?!(?!T\d\d:)[\w/-]|\.\d)",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+.-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{1,5}(?:[ .-]?\d{2,5}){1,4}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4})(?![\w-])",
}
#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
PERSONAL = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
ALONE = {kind: re.compile(pattern) for kind, pattern in KINDS.items()}
#: Everything above has a digit or an at sign; most texts have neither.
HINT = re.compile("[0-9@]")


def permute(value: int, size: int, key: bytes, tweak: bytes) -> int:
    """Another number below ``size``: a Feistel permutation, repeated while it leads beyond ``size``."""
    side = isqrt(size - 1) + 1
    width = (side.bit_length() + 7) // 8
    while True:
        left, right = divmod(value, side)
        for turn in range(ROUNDS):
            mixed = blake2b(right.to_bytes(width, "big") + bytes((turn,)) + tweak, key=key).digest()
            left, right = right, (left + int.from_bytes(mixed, "big")) % side
        value = left * side + right
        if value < size:
            return value


def permute_places(places: list[tuple[int, int]], key: bytes, tweak: bytes) -> list[int]:
    """Permutes a number written with places of (digit, radix); returns its new digits."""
    value = 0
    for digit, radix in places:
        value = value * radix + digit
    value = permute(value, prod(radix for _, radix in places), key, tweak)
    digits = []
    for _, radix in reversed(places):
        value, digit = divmod(value, radix)
        digits.append(digit)
    return digits[::-1]


def permute_text(text: str, key: bytes, kind: str) -> str:
    """Swaps each letter or digit for one of its own alphabet; other characters stay.

    Only letters and digits decide the result, so a number maps to the same
    digits however it is grouped.
    """
    alphabets = (HEX,) if re.fullmatch("[0-9a-f]{16,}", text) and not text.isdigit() else ALPHABETS
    found = [(at, a, a.index(c)) for at, c in enumerate(text) for a in alphabets if c in a]
    out, before = list(text), kind.encode()
    for start in range(0, len(found), BLOCK):
        block = found[start : start + BLOCK]
        new = permute_places([(digit, len(a)) for _, a, digit in block], key, before)
        for (at, alphabet, _), digit in zip(block, new):
            out[at] = alphabet[digit]
        before = blake2b(before + repr([digit for *_, digit in block]).encode(), digest_size=16).digest()
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """The digit that completes a payment card number."""
    doubled = (int(d) * (2 - at % 2) for at, d in enumerate(reversed(digits)))
    return str(-sum(n // 10 + n % 10 for n in doubled) % 10)


def refill(pattern: str, characters: str) -> str:
    """``pattern`` with its letters and digits replaced in turn."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in pattern)


def card(text: str, key: bytes) -> str | None:
    digits = re.sub("[ -]", "", text)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    new = digits[0] + permute_text(digits[1:-1], key, "card" + digits[0])
    return refill(text, new + luhn_digit(new))


def iban(text: str, key: bytes) -> str | None:
    def check(country: str, account: str, digits: str) -> int:
        return int("".join(str(int(c, 36)) for c in account + country + digits)) % 97

    code = text.replace(" ", "")
    country, account = code[:2], code[4:]
    if check(country, account, code[2:4]) != 1:
        return None
    new = permute_text(account, key, "iban" + country)
    return refill(text, f"{country}{98 - check(country, new, '00'):02d}{new}")


def ip(text: str, key: bytes) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts) or parts[0] in ("0", "127"):
        return None
    # An octet stays among those with as many digits.
    least, sizes = zip(*(((0, 10), (10, 90), (100, 156))[len(p) - 1] for p in parts))
    while True:
        places = [(int(p) - low, size) for p, low, size in zip(parts, least, sizes)]
        parts = [str(low + n) for low, n in zip(least, permute_places(places, key, b"ip"))]
        if parts[0] not in ("0", "127"):
            return ".".join(parts)


def read_date(numbers: list[str]) -> tuple[int, tuple[int, ...]] | None:
    """The day, and where its year, month and day stand; day before month where both are possible."""
    for order in ((0, 1, 2),) if len(numbers[0]) == 4 else ((2, 1, 0), (2, 0, 1)):
        try:
            day = dt.date(*(int(numbers[at]) for at in order)).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            return day, order
    return None


def date(text: str, key: bytes) -> str | None:
    numbers, signs = re.findall(r"\d+", text), re.findall(r"\D", text)
    if signs[0] != signs[1] or not (found := read_date(numbers)):
        return None
    day, order = found
    while True:  # until it has the same digits and is read in the same order, so that no two dates get the same one
        day = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, b"date")
        new = dt.date.fromordinal(day)
        parts = dict(zip(order, (new.year, new.month, new.day)))
        written = [f"{parts[at]:0{len(numbers[at])}d}" for at in range(3)]
        if list(map(len, written)) == list(map(len, numbers)) and read_date(written) == (day, order):
            return signs[0].join(written)


def ssn(text: str, key: bytes) -> str | None:
    def valid(x: str) -> bool:
        return x[:3] not in ("000", "666") and x[0] != "9" and x[4:6] != "00" and x[7:] != "0000"

    if not valid(text):
        return None
    new = permute_text(text, key, "ssn")
    while not valid(new):  # still a permutation of the valid numbers
        new = permute_text(new, key, "ssn")
    return new


def phone(text: str, key: bytes) -> str | None:
    if not 8 <= sum(c.isdigit() for c in text) <= 15:
        return None
    code = re.match(r"\+\d{1,3}(?=\D)|", text)[0]
    return code + permute_text(text[len(code) :], key, "phone")


def email(text: str, key: bytes) -> str:
    name, _, ending = text.rpartition(".")
    return f"{permute_text(name, key, 'email')}.{ending}"


def secret(text: str, key: bytes) -> str | None:
    """Permutes the value and leaves the name in front of it."""
    name = re.match(r"""[\w-]+["']?\s*[:=]\s*["']?""", text)
    at = name.end() if name else 0
    value = text[at:]
    if not re.search("[0-9]", value) or not re.search("[A-Za-z]", value):
        return None
    return text[:at] + permute_text(value, key, "secret")


REPLACE = {f.__name__: f for f in (secret, email, iban, ip, date, card, ssn, phone)}


def endings(kind: str, text: str) -> list[int]:
    """Where the value at the start of a match may end, likeliest first.

    A number or word that follows a card number or IBAN can look like its last group.
    """
    ends = [len(text)]
    if kind == "card" and len(text) > 19:  # longer than four groups of four
        ends.append(19)
    if kind == "iban" and (length := IBAN_LENGTHS.get(text[:2])):
        groups = (found.start() for found in re.finditer(" ", text))
        ends = [end for end in groups if end - text.count(" ", 0, end) == length] + ends
    return ends


def replaced_value(kind: str, text: str, key: bytes) -> tuple[int, str] | None:
    """Length and pseudonym of the value that a match starts with; None if it isn't valid."""
    return next(((end, new) for end in endings(kind, text) if (new := REPLACE[kind](text[:end], key))), None)


def replacements(text: str, key: bytes) -> Iterator[tuple[str, int, int, str]]:
    """(kind, start, end, pseudonym) of every personal value found, in order."""
    at = 0
    while found := PERSONAL.search(text, at):
        kind = next(k for k in KINDS if found[k] is not None)
        value = replaced_value(kind, found[0], key)
        # What one pattern takes and validation turns down may hold a value of another kind.
        others = [] if value else [(k, m) for k in KINDS if k != kind and (m := ALONE[k].match(text, found.start()))]
        for other, match in others:
            if value := replaced_value(other, match[0], key):
                kind = other
                break
        if value:
            length, new = value
            at = found.start() + length
            yield kind, found.start(), at, new
        else:
            at = found.start() + 1
            if kind == "secret" and not re.search("[0-9]", found[0]):
                # Only the end of such a value can start another one: an address, or the name of a secret.
                at = max(at, found.end() - 64)


def pseudonymise_text(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with all personal values replaced, and where they were (kind, start, length in characters)."""
    if not HINT.search(text):
        return text, []
    parts, spans, at = [], [], 0
    for kind, start, end, new in replacements(text, key):
        parts += text[at:start], new
        spans.append({"kind": kind, "start": start, "length": end - start})
        at = end
    return "".join((*parts, text[at:])), spans


def pseudonymise(text: Column, key: bytes) -> Column:
    """Column of (text, spans) for a text column. A NULL text stays NULL, without spans.

    ``key`` is the secret of up to 64 bytes that links pseudonyms to values.
    """
    spans = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()}))

    @F.arrow_udf("text string, spans array<struct<kind: string, start: int, length: int>>")
    def replaced(texts: pa.Array) -> pa.Array:
        found = [(None, []) if (t := x.as_py()) is None else pseudonymise_text(t, key) for x in texts]
        columns = pa.array([t for t, _ in found], pa.string()), pa.array([s for _, s in found], spans)
        return pa.StructArray.from_arrays(columns, ["text", "spans"])

    return replaced(text)
