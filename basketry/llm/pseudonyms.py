"""Replacing personal numbers, dates and addresses by pseudonyms of the same format.

Every value is numbered within its format (all valid card numbers of a length,
all days of two centuries, ...) and a keyed Feistel permutation of that range
gives its pseudonym. Equal values get equal pseudonyms in all documents, no
two values share one, and the key's holder can reverse it.
"""

from __future__ import annotations

import bisect
import datetime
import hashlib
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1), datetime.date(2099, 12, 31)
# All days up to the 12th of their month, and all later ones.
DAYS: tuple[list[datetime.date], list[datetime.date]] = ([], [])
for _number in range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1):
    _day = datetime.date.fromordinal(_number)
    DAYS[_day.day > 12].append(_day)
DIGITS, HEX = "0123456789", "0123456789abcdef"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def permute(value: int, size: int, key: bytes, reverse: bool = False) -> int:
    """A keyed permutation of 0 .. ``size`` - 1."""
    left = math.isqrt(max(size - 1, 0)) + 1
    right = -(-size // left)

    def scramble(turn: int, half: int) -> int:
        data = turn.to_bytes(1) + half.to_bytes((half.bit_length() + 7) // 8 or 1)
        return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=64).digest())

    while True:
        # Even rounds leave the halves in their own ranges.
        high, low = divmod(value, left)
        if reverse:
            for turn in reversed(range(ROUNDS)):
                low, high = (high - scramble(turn, low)) % (right if turn % 2 else left), low
        else:
            for turn in range(ROUNDS):
                low, high = high, (low + scramble(turn, high)) % (right if turn % 2 else left)
        value = high * left + low
        # The network covers slightly more than the range; walk on until back inside.
        if value < size:
            return value


def _characters(text: str, alphabets: list[str], key: bytes) -> str:
    """Permute ``text`` among all strings with a character of each alphabet."""
    value, size = 0, 1
    for character, alphabet in zip(text, alphabets):
        value, size = value * len(alphabet) + alphabet.index(character), size * len(alphabet)
    value, out = permute(value, size, key), []
    for alphabet in reversed(alphabets):
        value, at = divmod(value, len(alphabet))
        out.append(alphabet[at])
    return "".join(reversed(out))


def _refill(text: str, characters: str, wanted: Callable[[str], bool]) -> str:
    """Put ``characters`` where ``text`` has wanted ones; all else keeps its place."""
    rest = iter(characters)
    return "".join(next(rest) if wanted(c) else c for c in text)


def _digits(text: str, key: bytes) -> str:
    digits = [c for c in text if c in DIGITS]
    return _refill(text, _characters("".join(digits), [DIGITS] * len(digits), key),
                   DIGITS.__contains__)


def check_digit(digits: str) -> str:
    """The last digit of a card number, from those before it (Luhn)."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 if place % 2 else 2)
        total += value - 9 if value > 9 else value
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    """Card numbers keep a right check digit; account numbers without one stay without."""
    digits = "".join(c for c in text if c in DIGITS)
    if not 13 <= len(digits) <= 19:
        return None
    body = _characters(digits[:-1], [DIGITS] * (len(digits) - 1), key)
    # How far the last digit is from the check digit is kept.
    last = (int(check_digit(body)) + int(digits[-1]) - int(check_digit(digits[:-1]))) % 10
    return _refill(text, body + str(last), DIGITS.__contains__)


def _phone(text: str, key: bytes) -> str:
    """The country code stays."""
    head = re.match(r"\+\d{1,3}(?=[ .(-])", text)
    at = head.end() if head else 0
    return text[:at] + _digits(text[at:], key)


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts)), 1 << 32, key)
    return ".".join(map(str, value.to_bytes(4)))


def _social(text: str, key: bytes) -> str | None:
    """Area 001-899 but 666, group 01-99, serial 0001-9999."""
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(value, 898 * 99 * 9999, key), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _date(text: str, key: bytes) -> str | None:
    """Year-month-day, day/month/year or, if that is no date, month/day/year.

    Days up to the 12th and later ones are permuted apart. So a pseudonym reads
    in the same order as its date, and equal days agree in all orders.
    """
    mark = re.search(r"\D", text)[0]
    parts = [int(p) for p in text.split(mark)]
    if text.index(mark) == 4:
        (year, month, day), order = parts, f"%Y{mark}%m{mark}%d"
    elif parts[1] <= 12:
        (day, month, year), order = parts, f"%d{mark}%m{mark}%Y"
    else:
        (month, day, year), order = parts, f"%m{mark}%d{mark}%Y"
    try:
        date = datetime.date(year, month, day)
    except ValueError:
        return None
    if not FIRST_DAY <= date <= LAST_DAY:
        return None
    days = DAYS[day > 12]
    return days[permute(bisect.bisect_left(days, date), len(days), key)].strftime(order)


def _mailbox(text: str, key: bytes) -> str:
    """The name before the @, letters for letters and digits for digits; the domain stays."""
    name, domain = text.rsplit("@", 1)
    alphabets = {c: a for a in (DIGITS, LETTERS, LETTERS.upper()) for c in a}
    known = [c for c in name if c in alphabets]
    changed = _characters("".join(known), [alphabets[c] for c in known], key)
    return _refill(name, changed, alphabets.__contains__) + "@" + domain


def _secret(text: str, key: bytes) -> str:
    """Hexadecimal keys keep their length and case."""
    changed = _characters(text.lower(), [HEX] * len(text), key)
    return changed.upper() if text.upper() == text else changed


# The first kind that validates a match wins. All but mail start with a digit,
# a plus or a bracket, which keeps the search fast. A time may follow a year-first date.
NUMBERS = re.compile(r"""(?<![\w.+-])(?:
    (?P<date>\d{4}(?P<m>[-/.])\d{2}(?P=m)\d{2} | \d{2}(?P<n>[-/.])\d{2}(?P=n)\d{4})
  | (?P<social>\d{3}-\d{2}-\d{4})
  | (?P<address>\d{1,3}(?:\.\d{1,3}){3})
  | (?P<card>\d{4}(?P<s>[ -]?)\d{4}(?P=s)\d{4}(?P=s)\d{1,7} | \d{4}[ -]\d{6}[ -]\d{5})
  | (?P<phone>(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}
            | \+\d{1,3}(?:[ .-]?\d{2,4}){2,4} | \d{3}[-.]\d{3}[-.]\d{4})
  )(?:(?![\w-]|\.\d) | (?(m)(?=T\d{2})|(?!)))""", re.VERBOSE | re.ASCII)
MAIL = re.compile(r"(?P<mail>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")
SECRET = re.compile(r"(?P<secret>\b(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})\b)", re.ASCII)
RULES: dict[str, Callable[[str, bytes], str | None]] = {
    "date": _date, "social": _social, "address": _address, "card": _card, "phone": _phone,
    "mail": _mailbox, "secret": _secret}


def pseudonymise(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and the kind, start and end of each in the original text."""
    patterns = [NUMBERS, SECRET]
    if "@" in text:
        patterns.append(MAIL)
    found = []
    for pattern in patterns:
        for match in pattern.finditer(text):
            kind = next(k for k, v in match.groupdict().items() if v is not None and k in RULES)
            value = RULES[kind](match[0], hashlib.blake2b(kind.encode(), key=key).digest())
            if value is not None:
                found.append((match.start(), match.end(), kind, value))
    out, spans, at = [], [], 0
    for start, end, kind, value in sorted(found):
        if start >= at:
            out += [text[at:start], value]
            spans.append((kind, start, end))
            at = end
    return "".join([*out, text[at:]]), spans


def pseudonymise_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text with pseudonyms, n_replaced and ``spans`` (kind, start, end in the original).

    ``key`` has 1 to 64 bytes. A null text stays null. Rows that repeat are
    treated alike. Numbers that fail their format's rules (an address part
    over 255, the 31st of February) are left as they are.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            done = [pseudonymise(t, key) if t else (t, []) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([t for t, _ in done], pa.string()),
                pa.array([len(s) for _, s in done], pa.int32()),
                pa.array([[dict(zip(("kind", "start", "end"), x)) for x in s] for _, s in done],
                         pa.list_(span))], ["doc_id", "text", "n_replaced", "spans"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        replace, "doc_id long, text string, n_replaced int, "
                 "spans array<struct<kind: string, start: int, end: int>>")
