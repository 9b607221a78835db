"""Pseudonyms for personal data that keep its format.

Numbers and dates that pass their checks are replaced by others of the same form,
through a permutation that depends on a key (a Feistel network).  So one
value gets the same pseudonym in every document, two values never share one, and
nobody without the key can tell the original.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache, partial
from hashlib import blake2b, shake_256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthgrid.llm.corpus import slices, text_of

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Characters of a name before the @ that are permuted together.
NAME_PART = 128

#: What each kind looks like, surest first; a check follows.  A number that is found ends those beside it.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": r"(?<![\d.+])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "date": r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d?[/.]\d\d?[/.]\d{4})(?![/-]?\d)",
    "social": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    # In one piece or in the groups printed on cards, of which the first is no year.
    "card": r"(?<![\d+])(?:\d{13,19}|(?!19|20)\d{4}(?:([ -])\d{4}\1\d{4}\1\d{4}|([ -])\d{6}\2\d{4,5}))(?!\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,12}(?!\d)|(?<![\d(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
    # Three groups; with spaces only those that an area and an exchange may have.
    r"|(?<![\d+(])(?<!\d[.-])(?:1[ .-])?(?:\d{3}([.-])\d{3}\1\d{4}|[2-9]\d\d [2-9]\d\d \d{4})(?![.-]?\d)",
}
FORMS = {kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()}
#: All kinds but e-mail addresses lie within such a run.
NUMBERS = re.compile(r"[0-9+(][0-9 ()./+-]{6,}")
GROUP = re.compile(r"[0-9]+")
#: Numbers that may hold a card number in other groups.
CARD_RUN = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}")
#: The start of a phone number: what follows belongs to it.
PHONE_START = re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?\Z")
#: Digits of phone numbers, with the country's code, where all have the same number.
PHONE_DIGITS = {"1": 11, "7": 11, "31": 11, "33": 11, "34": 11, "41": 11, "44": 12, "48": 11, "52": 12, "61": 11, "91": 12, "351": 12}

#: Start, end, kind and pseudonym.
Found = tuple[int, int, str, str]


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """The place of ``value`` in a keyed permutation of the numbers below ``size``."""
    if size < 2:
        return value
    left_size = math.isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    found = value
    while True:  # walks on until it is back below ``size``
        left, right = divmod(found, right_size)
        for n in range(0, ROUNDS, 2):
            left = (left + _mixed(key, kind, size, n, right)) % left_size
            right = (right + _mixed(key, kind, size, n + 1, left)) % right_size
        found = left * right_size + right
        if found < size:
            return found


def _mixed(key: bytes, kind: str, size: int, n: int, half: int) -> int:
    """A number as long as those it is added to, so that no part of a long value stays."""
    start = blake2b(f"{kind}:{size}:{n}:{half}".encode(), key=key).digest()
    return int.from_bytes(shake_256(start).digest(size.bit_length() // 16 + 16))


def luhn(digits: str) -> int:
    """The check digit that follows ``digits``."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _filled(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(new), form)


def _digits(text: str, key: bytes, kind: str) -> str:
    own = re.sub(r"[^0-9]", "", text)
    return _filled(text, f"{permuted(int(own), 10 ** len(own), key, kind):0{len(own)}d}")


def _card(text: str, key: bytes) -> str | None:
    own = re.sub(r"[^0-9]", "", text)
    if luhn(own[:-1]) != int(own[-1]):
        return None
    new = f"{permuted(int(own[:-1]), 10 ** (len(own) - 1), key, 'card'):0{len(own) - 1}d}"
    return _filled(text, new + str(luhn(new)))


def _phone(text: str, key: bytes) -> str | None:
    country = re.match(r"(?:\+\d{1,3}|1)(?=[ .(-])", text)  # stays when it is set apart
    at = country.end() if country else 0
    return text[:at] + _digits(text[at:], key, "phone")


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permuted(int.from_bytes(bytes(parts)), 1 << 32, key, "address").to_bytes(4)))


def _date(text: str, key: bytes) -> str | None:
    """Reads the day first in dates with slashes or points, or the month if only that gives a date.

    Days up to the 12th and later ones are permuted among themselves, so that the
    pseudonym is read in the same order.
    """
    a, b, c = parts = GROUP.findall(text)
    orders = ["ymd"] if len(a) == 4 else ["dmy", "mdy"]
    order, own = next(((o, day) for o in orders if (day := _day(dict(zip(o, map(int, parts), strict=True))))), ("", None))
    if own is None or not FIRST_DAY <= own.toordinal() <= LAST_DAY:
        return None
    new = own
    while new is own or (new.day > 12) != (own.day > 12):
        new = date.fromordinal(FIRST_DAY + permuted(new.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
    width = min(len(a), len(b), 2)  # 1: without leading zeros
    values = {"y": f"{new.year}", "m": f"{new.month:0{width}d}", "d": f"{new.day:0{width}d}"}
    filled = iter(order)
    return GROUP.sub(lambda _: values[next(filled)], text)


def _day(parts: dict[str, int]) -> date | None:
    try:
        return date(parts["y"], parts["m"], parts["d"])
    except ValueError:
        return None


def _social(text: str, key: bytes) -> str | None:
    """Area 1 to 899 without 666, group 1 to 99, serial 1 to 9999."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    own = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permuted(own, 898 * 99 * 9999, key, "social"), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _email(text: str, key: bytes) -> str:
    """Permutes the letters and digits before the @, each within its own alphabet; very long names in parts."""
    local, at, domain = text.partition("@")
    starts = range(0, len(local), NAME_PART)
    return "".join(_name(local[n : n + NAME_PART], key, f"{n or ''}{domain.lower()}") for n in starts) + at + domain


def _name(text: str, key: bytes, within: str) -> str:
    sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in text]
    value = 0
    for c, size in zip(text.lower(), sizes, strict=True):
        value = value * size + (int(c) if size == 10 else LETTERS.index(c) if size == 26 else 0)
    value = permuted(value, math.prod(sizes), key, f"email{sizes}{within}")
    new = []
    for c, size in zip(reversed(text), reversed(sizes), strict=True):
        value, own = divmod(value, size)
        new.append(str(own) if size == 10 else (LETTERS[own].upper() if c.isupper() else LETTERS[own]) if size == 26 else c)
    return "".join(reversed(new))


PSEUDONYMS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email,
    "address": _address,
    "date": _date,
    "social": _social,
    "card": _card,
    "phone": _phone,
}


@lru_cache(50_000)
def _pseudonym(kind: str, text: str, key: bytes) -> str | None:
    return PSEUDONYMS[kind](text, key)


def pseudonymised(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kinds that were replaced."""
    found = list(_matching("email", text, 0, len(text), key)) if "@" in text else []
    numbers = [run.span() for free in _free(found, 0, len(text)) for run in NUMBERS.finditer(text, *free)]
    for start, end in numbers:
        inside: list[Found] = []
        for search in SEARCHES:
            inside = sorted(inside + [f for free in _free(inside, start, end) for f in search(text, *free, key)])
        found += inside
    found.sort()
    pieces, at = [], 0
    for start, end, _, new in found:
        pieces += text[at:start], new
        at = end
    return "".join([*pieces, text[at:]]), [kind for _, _, kind, _ in found]


def _free(found: list[Found], start: int, end: int) -> list[tuple[int, int]]:
    """What lies between the sorted ``found``."""
    return list(zip([start, *(f[1] for f in found)], [*(f[0] for f in found), end], strict=True))


def _matching(kind: str, text: str, start: int, end: int, key: bytes) -> Iterator[Found]:
    """What has the form of ``kind`` and passes its check; after a failed one the search goes on at the next character."""
    while match := FORMS[kind].search(text, start, end):
        a, b = match.span()
        if kind == "phone":
            b = a + _phone_length(match[0])
        of_phone = kind in ("address", "date", "social") and PHONE_START.search(text, max(a - 12, 0), a)
        new = None if of_phone else _pseudonym(kind, text[a:b], key)
        if new is not None:
            yield a, b, kind, new
        start = a + 1 if new is None else b


def _phone_length(text: str) -> int:
    """Where a phone number ends that other numbers may follow.

    It has its country's number of digits, if that is known.  Otherwise it ends at a
    space after a group set off by another sign or after a long group, and never
    has more than 15 digits.
    """
    if text[0] != "+":
        return len(text)
    groups = [g for g in GROUP.finditer(text) if text[g.start() - 1 : g.end() + 1] != "(0)"]
    ends = list(zip(accumulate(len(g[0]) for g in groups), groups, strict=True))
    whole = next((n for code, n in PHONE_DIGITS.items() if text.startswith(code, 1)), 0)
    for digits, group in ends:
        if digits == whole:
            return group.end()
    for digits, group in ends:
        if digits >= 10 and text[group.end() : group.end() + 1] == " " and (text[group.start() - 1] in ".-" or len(group[0]) >= 7):
            return group.end()
    return max((group.end() for digits, group in ends if 8 <= digits <= 15), default=len(text))


def _grouped_cards(text: str, start: int, end: int, key: bytes) -> Iterator[Found]:
    """Card numbers in unusual groups: the longest parts of a run of numbers that pass the check.

    A part may start and end at any number if it has up to three groups, or groups of
    four.  In smaller groups any row of numbers would do, so only the run's end is tried.
    """
    for run in CARD_RUN.finditer(text, start, end):
        groups = [g.span() for g in GROUP.finditer(text, *run.span())]
        parts = []
        for i in range(len(groups)):
            sizes: list[int] = []
            for j, (c, b) in enumerate(groups[i : i + 19], i):
                sizes.append(b - c)
                if sum(sizes) > 19:
                    break
                last = j == len(groups) - 1 and (i == 0 or sum(sizes) + groups[i - 1][1] - groups[i - 1][0] > 19)
                if sum(sizes) >= 13 and (last or len(sizes) <= 3 or {*sizes[:-1]} == {4}):
                    parts.append((-sum(sizes), i, j))
        taken: set[int] = set()
        for _, i, j in sorted(parts):
            a, b = groups[i][0], groups[j][1]
            if taken.isdisjoint(range(i, j + 1)) and (new := _pseudonym("card", text[a:b], key)) is not None:
                taken.update(range(i, j + 1))
                yield a, b, "card", new


#: In this order; each searches what the ones before it left.
SEARCHES = (*(partial(_matching, kind) for kind in PATTERNS if kind != "email"), _grouped_cards)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace e-mail addresses, phone, card and social security numbers, IPv4 addresses and dates.

    Returns ``doc_id``, ``text`` (a null text stays null) and ``kinds``, what was
    replaced in order, for each row of ``docs``, repeated ones too.  Card numbers
    must have a right check digit, the others values that exist; what fails its
    check stays as it is.
    """
    key = blake2b(key).digest()  # of any length
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").isNull().alias("missing"), text_of().alias("text"))
    done = rows.mapInArrow(partial(_replace, key), "doc_id long, missing boolean, text string, kinds array<string>")
    return done.select("doc_id", F.when(~F.col("missing"), F.col("text")).alias("text"), "kinds")


def _replace(key: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        done = [pseudonymised(text, key) for text in batch.column("text").to_pylist()]
        texts, kinds = pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts, kinds], ["doc_id", "missing", "text", "kinds"])
