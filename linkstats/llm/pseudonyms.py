"""Format-preserving pseudonyms for personal data in texts.

Each found value is read as a number within its format (the payload of a card
number, the day of a date) and permuted by a keyed Feistel network over just
that range. The result has the same format and passes the same validation,
and equal values get equal pseudonyms in every document, whatever separators
they are written with.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
KEY_SETTING = "spark.linkstats.pseudonymKey"

_FIRST_DAY, _DAYS = date(1900, 1, 1), 73049  # up to the end of 2099

PATTERN = re.compile(
    r"""
    (?P<email>(?<![A-Za-z0-9._%+-])[._%+-]*+[A-Za-z0-9][A-Za-z0-9._%+-]*+@(?=[A-Za-z0-9-]+\.)[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b)
  | (?P<secret>\b(?:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key)["']?\s*[=:]\s*["']?[A-Za-z0-9+/_-]{8,})
  | (?P<iban>\b[A-Z]{2}[0-9]{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?\b)
  | (?P<date>(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?![\w/-]|\.[0-9]))
  | (?P<ip>(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9]))
  | (?P<phone>(?<![\w.])(?:\+1[ .-]?)?(?:\([0-9]{3}\)\ ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])
      |(?<![\w.])\+(?!1\b)[1-9][0-9]{0,2}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}(?![\w-]))
  | (?P<ssn>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))
  | (?P<card>(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-]))
    """,
    re.VERBOSE | re.IGNORECASE,
)

#: A text without any of these holds nothing that PATTERN finds.
_MAYBE = re.compile(r"[0-9]{2}|[0-9]/|[0-9]\.[0-9]|@|(?i:passw|pwd|token|secret|key)")

#: How many letters and digits an IBAN has, by country.
IBAN_LENGTHS = {
    country: int(line[:2])
    for line in """
15 NO
16 BE
18 DK FI FK FO GL NL SD
19 MK SI
20 AT BA EE KZ LT LU MN XK
21 CH HR LI LV
22 BG BH CR DE GB GE IE ME RS VA
23 AE GI IL IQ OM SO TL
24 AD CZ ES MD PK RO SA SE SK TN VG
25 LY PT ST
26 IS TR
27 BI DJ FR GR IT MC MR SM
28 AL AZ BY CY DO GT HN HU LB NI PL SV
29 BR EG PS QA UA
30 JO KW MU YE
31 MT SC
32 LC
33 RU
""".strip().splitlines()
    for country in line[3:].split()
}


class Feistel:
    """Keyed permutations of the whole numbers below any size."""

    def __init__(self, key: bytes) -> None:
        self.key = key

    def __call__(self, kind: str, value: int, size: int) -> int:
        """The place of ``value`` in the permutation of 0 to size - 1 that belongs to ``kind``."""
        if size < 2:
            return value
        left_size = math.isqrt(size - 1) + 1
        right_size = -(-size // left_size)
        while True:
            left, right = divmod(value, right_size)
            for turn in range(0, ROUNDS, 2):
                left = (left + self._mix(kind, size, turn, right)) % left_size
                right = (right + self._mix(kind, size, turn + 1, left)) % right_size
            value = left * right_size + right
            if value < size:  # a value outside is permuted again
                return value

    def _mix(self, kind: str, size: int, turn: int, half: int) -> int:
        data = f"{kind}|{size}|{turn}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest(), "little")


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    total = sum(int(d) if i % 2 else (2 * int(d) - 9 * (d > "4")) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def _fill(template: str, symbols: str) -> str:
    """The template with its letters and digits replaced in turn."""
    left = iter(symbols)
    return "".join(next(left) if c.isalnum() else c for c in template)


def _permute_symbols(permute: Feistel, kind: str, text: str, hexadecimal: bool = False) -> str:
    """Permute letters and digits of a text; each stays a digit, a small or a capital letter."""
    small = "0123456789abcdef" if hexadecimal else None
    sets = [small or next(s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s) for c in text]
    value, size = 0, 1
    for c, s in zip(text, sets, strict=True):
        value, size = value * len(s) + s.index(c), size * len(s)
    value, found = permute(f"{kind}{''.join(s[0] for s in sets)}", value, size), []
    for s in reversed(sets):
        value, at = divmod(value, len(s))
        found.append(s[at])
    return "".join(reversed(found))


def _read_date(text: str) -> tuple[str, date] | None:
    """How a date is written and its day, if it exists; with slashes the month comes first where it can."""
    a, b, c = map(int, re.split(r"\D", text))
    orders = {"-": [("ymd", a, b, c)], ".": [("dmy", c, b, a)], "/": [("mdy", c, a, b), ("dmy", c, b, a)]}
    for order, year, month, day in orders[re.search(r"\D", text)[0]]:
        try:
            found = date(year, month, day)
        except ValueError:
            continue
        return (order, found) if _FIRST_DAY.year <= year < 2100 else None
    return None


def _iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def pseudonym(permute: Feistel, kind: str, text: str) -> str | None:
    """The pseudonym of a found value, or None if the value fails its validation."""
    plain = re.sub(r"[^A-Za-z0-9]", "", text)
    if kind == "card":
        if not 13 <= len(plain) <= 19 or luhn_digit(plain[:-1]) != plain[-1] or len(set(plain)) == 1:
            return None
        size = len(plain) - 2
        payload = plain[0] + str(permute(kind, int(plain[1:-1]), 10**size)).zfill(size)
        return _fill(text, payload + luhn_digit(payload))
    if kind == "phone":
        if not 9 <= len(plain) <= 15:
            return None
        keep = len(re.match(r"\+[0-9]*", text)[0]) - 1 if text[0] == "+" and not text[1:].isdigit() else 0
        if len(plain) == 10 + keep and plain[:keep] in ("", "1"):  # one number with and without its country code
            return _fill(text, plain[:keep] + str(permute("phone", int(plain[keep:]), 10**10)).zfill(10))
        return _fill(text, plain[:2] + str(permute(f"phone{plain[:2]}", int(plain[2:]), 10 ** len(plain[2:]))).zfill(len(plain) - 2))
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        ranges = [(0, 10) if p < 10 else (10, 90) if p < 100 else (100, 156) for p in parts]  # an octet keeps its length
        value = 0
        for p, (low, n) in zip(parts, ranges, strict=True):
            value = value * n + p - low
        value, new = permute(f"ip{ranges}", value, math.prod(n for _, n in ranges)), []
        for low, n in reversed(ranges):
            value, at = divmod(value, n)
            new.append(str(low + at))
        return ".".join(reversed(new))
    if kind == "date":
        found = _read_date(text)
        if not found:
            return None
        order, day = found
        written, lengths = re.split(r"\D", text), (day.month < 10, day.day < 10)
        while True:
            day = _FIRST_DAY + timedelta(permute(f"date{order}", (day - _FIRST_DAY).days, _DAYS))
            parts = {"y": day.year, "m": day.month, "d": day.day}
            new = re.search(r"\D", text)[0].join(str(parts[p]).zfill(len(w)) for p, w in zip(order, written, strict=True))
            if (day.month < 10, day.day < 10) == lengths and _read_date(new) == (order, day):
                return new
    if kind == "ssn":
        valid = lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[3:5] != "00" and s[5:] != "0000"
        if not valid(plain):
            return None
        while True:
            plain = str(permute(kind, int(plain), 10**9)).zfill(9)
            if valid(plain):
                return _fill(text, plain)
    if kind == "iban":
        plain = plain.upper()
        if len(plain) < 15 or int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 != 1:
            return None
        account = _permute_symbols(permute, f"iban{plain[:2]}", plain[4:])
        return _fill(text, f"{plain[:2]}{_iban_check(plain[:2], account):02}{account}")
    if kind == "email":
        name, _, domain = text.partition("@")
        return _fill(name, _permute_symbols(permute, "email", re.sub(r"[^A-Za-z0-9]", "", name))) + "@" + domain
    start = re.match(r".*?[=:]\s*[\"']?", text, re.DOTALL).end()
    value = re.sub(r"[^A-Za-z0-9]", "", text[start:])
    return text[:start] + _fill(text[start:], _permute_symbols(permute, "secret", value, bool(re.fullmatch("[0-9a-f]+", value))))


def _readings(kind: str, text: str) -> Iterator[str]:
    """What a match may hold: all of it, or only its beginning where short words or numbers follow the value.

    The longest valid card number counts, so that no digit of a long one stays.
    """
    if kind == "iban" and text[:2].upper() in IBAN_LENGTHS:
        own = re.match(rf"(?:\ ?[A-Za-z0-9]){{{IBAN_LENGTHS[text[:2].upper()]}}}\b", text)
        if own:
            yield own[0]
    yield text
    if kind in ("card", "iban", "phone"):
        for i in range(len(text) - 1, 0, -1):
            if text[i] in " .-" and text[i - 1] not in " .-":
                yield text[:i]


def replace_values(key: bytes) -> Callable[[str], tuple[str, int]]:
    """A function from a text to the text with pseudonyms and the number of values replaced."""
    permute = Feistel(key)

    @lru_cache(100_000)
    def cached(kind: str, text: str) -> str | None:
        return next((new for part in _readings(kind, text) if (new := pseudonym(permute, kind, part)) is not None), None)

    def replace(text: str) -> tuple[str, int]:
        if not _MAYBE.search(text):
            return text, 0
        done, parts, at, start = 0, [], 0, 0
        while found := PATTERN.search(text, at):
            new = cached(found.lastgroup, found[0])
            if new is None:  # what follows the first symbols may still be a value of another kind
                at = found.start() + 1
                while at < len(text) and text[at - 1].isalnum() and text[at].isalnum():
                    at += 1
                continue
            parts += [text[start : found.start()], new]
            start = at = found.start() + len(new)  # pseudonyms are as long as what they replace
            done += 1
        return ("".join(parts) + text[start:], done) if done else (text, 0)

    return replace


def _replacer(key: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = replace_values(key)
        for batch in batches:
            found = [(None, 0) if t is None else replace(t) for t in batch["text"].to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array([t for t, _ in found], batch.schema.field("text").type)
            yield pa.RecordBatch.from_pydict(columns | {"replaced": pa.array([n for _, n in found], pa.int32())})
    return run


def pseudonymize(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """The documents with personal data in their texts replaced by pseudonyms.

    Found are card numbers (check digit valid), phone and US social security
    numbers, IBANs, IPv4 addresses, dates from 1900 to 2099, names in e-mail
    addresses, and passwords or tokens assigned to a name. Numbers that fail
    validation stay. Texts keep their length. All other columns are unchanged; ``count_col`` names a
    column to add with the number of values replaced.

    Null texts stay null. Repeated rows get equal texts. Whoever has the
    key can link and undo pseudonyms, so keep it secret.
    """
    names = ["text" if name == text_col else f"c{i}" for i, name in enumerate(docs.columns)]
    rows = docs.toDF(*names)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    found = rows.mapInArrow(_replacer(key), f"{fields}, replaced int")
    if count_col is None:
        return found.drop("replaced").toDF(*docs.columns)
    return found.toDF(*docs.columns, count_col)


def session_key(spark: SparkSession) -> bytes:
    """The key that the session sets in ``spark.linkstats.pseudonymKey``, or a new random one."""
    text = spark.conf.get(KEY_SETTING, None)
    return hashlib.sha256(text.encode()).digest() if text else secrets.token_bytes(32)


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` with pseudonyms for personal data, and how many each one holds."""
    return pseudonymize(spark.read.parquet(f"{sf_dir}/documents.parquet"), session_key(spark), count_col="replaced")
