"""Replace personal numbers, dates and addresses by keyed pseudonyms.

A validated value is mapped to another valid value of the same format by a
keyed permutation (a Feistel network over the value's own domain).  The same
value gives the same pseudonym in every document, however it is written there,
so records stay linked, and the key's holder can reverse it.
"""

from __future__ import annotations

import hmac
import ipaddress
import re
from bisect import bisect_left
from collections.abc import Iterator
from datetime import date, timedelta
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType

from wordmill.llm.common import text_slices, with_fields

ROUNDS = 8
DAYS_FROM, DAYS = date(1900, 1, 1), 73_049  # 1900 to 2099
# Country calling codes of one and two digits; all others have three.
SHORT_CALLING_CODES = frozenset(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 "
    "90 91 92 93 94 95 98".split())

BLOCK = 64  # characters of an address that are permuted together

_FOUND = re.compile(
    r"(?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?<![\w.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?<![\w:.])(?P<ipv6>(?=[\dA-Fa-f]{0,4}:)[\dA-Fa-f]{0,4}(?::[\dA-Fa-f]{0,4}){2,7})(?![\w:]|\.\d)"
    r"|(?<!\w)(?P<iban>[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?))(?!\w)"
    r"|(?<![\w-])(?P<date>\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{4})(?![\w-])"
    r"|(?<![\w-])(?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])"
    r"|(?<![\w-])(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])"
    r"|(?<!\w)(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}"
    r"|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\w)",
    re.A,
)


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``; ``back`` inverts it.

    The Feistel network permutes the next power of four; values that land
    outside are sent through again, which keeps it a permutation.
    """
    if size < 2:
        return value
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask, width = (1 << half) - 1, -(-half // 8)

    def mixed(turn: int, part: int) -> int:
        seed = f"{tweak}:{size}:{turn}:".encode() + part.to_bytes(width, "big")
        digest = b"".join(hmac.digest(key, seed + bytes([i]), "sha256") for i in range(-(-width // 32)))
        return int.from_bytes(digest[:width], "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right ^ mixed(turn, left), left
            else:
                left, right = right, left ^ mixed(turn, right)
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits``."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(pattern: str, characters: str, slots: str = "0123456789") -> str:
    """``pattern`` with its ``slots`` characters replaced, in order."""
    following = iter(characters)
    return "".join(next(following) if c in slots else c for c in pattern)


@lru_cache(maxsize=2)
def _days(late: bool) -> list[int]:
    """Days up to the 12th of a month, or the later ones, which no other order of day and month can mean."""
    return [place for place in range(DAYS) if ((DAYS_FROM + timedelta(place)).day > 12) == late]


def _date(text: str, key: bytes, back: bool) -> str | None:
    """Year first, day first, or month first where only that is valid.

    Days after the 12th change places among themselves, so that a pseudonym
    can be read in the order of its original only.
    """
    one, two, three = map(int, re.split(r"[./-]", text))
    marks = re.sub(r"\d", "", text)
    if one > 999:
        year, month, day, form = one, two, three, "{0:04}%s{1:02}%s{2:02}"
    elif two > 12:
        month, day, year, form = one, two, three, "{1:02}%s{2:02}%s{0:04}"
    else:
        day, month, year, form = one, two, three, "{2:02}%s{1:02}%s{0:04}"
    try:
        place = (date(year, month, day) - DAYS_FROM).days
    except ValueError:
        return None
    if not 0 <= place < DAYS:
        return None
    days = _days(day > 12)
    new = DAYS_FROM + timedelta(days[permute(bisect_left(days, place), len(days), key, "date", back)])
    return (form % (*marks,)).format(new.year, new.month, new.day)


def _phone(text: str, key: bytes, back: bool) -> str:
    """The calling code stays, and so does a 0 in brackets, which is not dialled with it."""
    start = 0
    if text[0] == "+":
        digits = re.sub(r"\D", "", text)
        left = next((n for n in (1, 2) if digits[:n] in SHORT_CALLING_CODES), 3)
        while left:
            left -= text[start].isdigit()
            start += 1
        start += len(re.match(r"(?:[ .-]?\(0\))?", text[start:])[0])
    own = re.sub(r"\D", "", text[start:])
    return text[:start] + _refill(text[start:], str(permute(int(own), 10 ** len(own), key, "phone", back)).zfill(len(own)))


def _ipv6(text: str, key: bytes, back: bool) -> str | None:
    """Addresses of the first 64-bit block, such as ``::1``, name no machine and stay."""
    try:
        value = int(ipaddress.IPv6Address(text))
    except ValueError:
        return None
    if value < 1 << 64 or not re.search(r"\d", text):
        return None
    return str(ipaddress.IPv6Address(permute(value, 1 << 128, key, "ipv6", back)))


def _iban_rest(text: str) -> int:
    """An account number's remainder modulo 97, which is 1 if its check digits are right."""
    return int("".join(str(int(char, 36)) for char in text[4:] + text[:4])) % 97


def _iban(text: str, key: bytes, back: bool) -> str | None:
    """The country stays; words in capitals after the number are no part of it."""
    plain = text.replace(" ", "")
    if _iban_rest(plain) != 1:
        shorter, space, word = text.rpartition(" ")
        new = _iban(shorter, key, back) if len(shorter) > 14 else None
        return new and new + space + word
    body = _relettered(plain[4:], key, "iban" + plain[:2], back)
    check = 98 - _iban_rest(f"{plain[:2]}00{body}")
    return _refill(text, f"{plain[:2]}{check:02}{body}", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _ssn(text: str, key: bytes, back: bool) -> str | None:
    """Social security numbers; areas 000, 666 and from 900, group 00 and serial 0000 are never given out."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    place, serial = divmod(permute(place, 898 * 99 * 9999, key, "ssn", back), 9999)
    area, group = divmod(place, 99)
    return f"{area + 1 + (area > 664):03}-{group + 1:02}-{serial + 1:04}"


def _email(text: str, key: bytes, back: bool) -> str:
    """Letters and digits of the local part change within their class; the domain stays."""
    local, at, domain = text.partition("@")
    blocks = (local[i:i + BLOCK] for i in range(0, len(local), BLOCK))
    return "".join(_relettered(block, key, f"email{i or ''}", back) for i, block in enumerate(blocks)) + at + domain


def _relettered(text: str, key: bytes, tweak: str, back: bool) -> str:
    classes = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    radix = [next((c for c in classes if char in c), None) for char in text]
    value, size = 0, 1
    for char, group in zip(text, radix):
        if group:
            value, size = value * len(group) + group.index(char), size * len(group)
    value, new = permute(value, size, key, tweak + "".join("-" if g is None else g[0] for g in radix), back), []
    for char, group in reversed([*zip(text, radix)]):
        if group:
            value, index = divmod(value, len(group))
            char = group[index]
        new.append(char)
    return "".join(reversed(new))


def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """The value's pseudonym in its own format, or None if it isn't a valid ``kind``."""
    if kind == "card":
        digits = re.sub(r"\D", "", text)
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, "card", back)).zfill(len(digits) - 1)
        return _refill(text, body + luhn_digit(body))
    if kind == "ip":
        parts = [int(part) for part in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 2 ** 32, key, "ip", back).to_bytes(4, "big")))
    return {"date": _date, "phone": _phone, "ipv6": _ipv6, "iban": _iban, "ssn": _ssn, "email": _email}[kind](text, key, back)


def pseudonymise(text: str | None, key: bytes, back: bool = False) -> tuple[str | None, list[str]]:
    """``text`` with every valid value replaced, and the kinds replaced, in text order."""
    kinds: list[str] = []
    if not text:
        return text, kinds

    def swap(match: re.Match) -> str:
        new = pseudonym(match.lastgroup, match[0], key, back)
        if new is None:
            return match[0]
        kinds.append(match.lastgroup)
        return new

    return _FOUND.sub(swap, text), kinds


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values of ``text_col`` replaced and ``pii_kinds`` appended.

    ``pii_kinds`` lists what was replaced (card, ip, ipv6, iban, date, ssn,
    phone, email), in text order.  Numbers that fail their check digit or range are left alone.
    Null and empty texts stay as they are, with an empty list.  A column
    called ``pii_kinds`` is replaced; all rows stay.
    """
    secret = key.encode()
    kept = [c for c in docs.columns if c.lower() != "pii_kinds"]
    at = kept.index(text_col)

    def swap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            done = [pseudonymise(text, secret) for text in batch.column(text_col).to_pylist()]
            columns = [batch.column(c) for c in kept]
            columns[at] = pa.array([text for text, _ in done], pa.string())
            kinds = pa.array([kinds for _, kinds in done], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*columns, kinds], names=[*kept, "pii_kinds"])

    source = docs.select(*kept)
    return source.mapInArrow(swap, with_fields(source, pii_kinds=ArrayType(StringType())))
