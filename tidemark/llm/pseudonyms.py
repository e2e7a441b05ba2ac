"""Replacing personal numbers and dates by pseudonyms of the same format.

Card, bank account, social security and phone numbers, network addresses, mail addresses and dates are
found by pattern and validated.  Each value is permuted within its format by a keyed Feistel network: a card number
becomes another valid card number, a date another date.  Equal values get equal pseudonyms in all
documents, different values different ones, and the holder of the key can take them back.

Texts are handled in a vectorized function, one at a time, without shuffling.  Defined cases: null
text stays null with no findings; numbers that fail validation are left alone; repeated rows are
treated alike; other columns are kept.
"""

from __future__ import annotations

import datetime
import functools
import hashlib
import ipaddress
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY
RESULT = ("text string, n_card long, n_phone long, n_address long, n_mail long, n_date long, n_identity long, "
          "n_account long")
MAILS = re.compile(r"(?P<mail>[\w.%+-]{1,64})(?=@[\w-]+\.[\w.-]*[^\W\d_])")
# Values with letters and digits, and whatever groups follow an account number.
MIXED = re.compile(r"(?<![^\W_])(?P<account>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?)(?![^\W_])"
                   r"|(?<![\w:.])(?P<address>[0-9a-fA-F]{4}(?::[0-9a-fA-F]{0,4}){2,7})(?![\w:])")
# Addresses below this one are not given to machines in networks.
FIRST_ADDRESS = 0x1000 << 112
# Numbers of ten digits as dialled in North America.
TEN_DIGITS = r"[2-9]\d\d[2-9]\d{6}"
# Numbers lie in stretches of digits and separators, which are quick to find.
STRETCHES = re.compile(r"[0-9+(.-][0-9+ ()./-]{7,}")
# Phone numbers with their country's code, then as dialled within a country.
PHONES = (
    r"\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}",
    r"(?:\+|00)(?:[17]|44(?:[ .-]?\(0\))?)(?:[ ()./-]{0,2}\d){10}",
    r"(?:\+|00)3[34](?:[ .-]?\(0\))?(?:[ ()./-]{0,2}\d){9}",
    r"(?:\+|00)[2-9]\d{1,2}(?:[ .-]?\(0\))?(?:[ ()./-]{0,2}\d){5,12}",
    r"(?:1[ .-])?(?:\([1-9]\d\d\) ?|[1-9]\d\d[ .-])\d{3}[ .-]\d{4}",
    r"(?<!\d[ .-])" + TEN_DIGITS + r"(?![ .-]?\d)",
    r"0[1-9](?:[ .-]\d\d){4}",
    r"0[1-9]\d{8,9}",
    r"\(?0[1-9]\d{1,3}\)?[ -]\d{3,4}[ -]\d{3,4}",
    r"\(?0[1-9]\d{1,4}\)?[ /-]{1,3}\d{5,8}",
    r"\(?0[1-9]\d{1,4}\)?[ /-]{1,3}\d{2,4}(?:[ -]\d{2,4}){1,3}",
    r"(?<!\d[ .-])[6-9](?:\d\d(?:[ -]\d{3}){2}|\d\d(?:[ -]\d\d){3}|\d[ -]\d{3}(?:[ -]\d\d){2})(?![ -]\d{3})",
)
COUNTRY_CODES = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
# Cards in their usual groups come first, so that a number beside one is not taken for a part of it.
NUMBERS = re.compile(
    r"(?P<card>(?<!\d)(?:(?!00)\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}([ -])\d{6}\3\d{4,5})(?!\d))"
    r"|(?P<date>(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])"
    r"|(?<!\d)(?<!\d[/.-])(?:\d{4}([/.])\d\d?\5\d\d?|\d\d?([/.-])\d\d?\6\d{4}|\d\d([/.])\d\d\7\d\d)(?![/.-]?\d))"
    r"|(?P<identity>(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-]))"
    r"|(?P<phone>(?<![\d+])(?:" + "|".join(PHONES) + r")(?!\d))"
    r"|(?P<address>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))", re.ASCII)
# Other runs of digits that may be cards.  Parts of a run are tried if they have few groups, as cards do.
RUNS = re.compile(r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)", re.ASCII)
CARD_GROUPS = 5


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1.

    Value and result are split into two halves of equal bits; ``ROUNDS`` times, one half is masked
    with a keyed digest of the other.  Results outside the range are permuted again until inside.
    """
    bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << bits) - 1

    def digest(step: int, half: int) -> int:
        message = step.to_bytes(1, "big") + size.to_bytes(32, "big") + half.to_bytes(32, "big")
        return int.from_bytes(hashlib.blake2b(message, key=key, digest_size=32).digest(), "big") & mask

    while True:
        left, right = value >> bits, value & mask
        for step in range(ROUNDS):
            if back:
                left, right = right ^ digest(ROUNDS - 1 - step, left), left
            else:
                left, right = right, left ^ digest(step, right)
        value = left << bits | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(int(d) if place % 2 else sum(divmod(2 * int(d), 10))
                for place, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _fill(value: str, digits: str) -> str:
    """``value`` with its digits replaced in order."""
    rest = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(rest), value)


def _digits(digits: str, key: bytes, back: bool) -> str:
    return str(permute(int(digits), 10 ** len(digits), key, back)).zfill(len(digits))


def _card(value: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"[^0-9]", "", value)
    if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = digits[0] + _digits(digits[1:-1], key, back)
    return _fill(value, body + check_digit(body))


def _phone(value: str, key: bytes, back: bool) -> str:
    """Permute the digits after the country's code or the leading zero, so that a number gets the same
    digits in all spellings.  The kind of first digit stays, as it tells spellings apart."""
    digits = re.sub(r"[^0-9]", "", value)
    kept = 0
    if value.startswith(("+", "00")):
        kept = 0 if value[0] == "+" else 2
        kept = COUNTRY_CODES.match(digits, kept).end() + ("(0)" in value)
    elif digits[0] == "0" or len(digits) == 11:
        kept = 1
    own = new = digits[kept:]
    while new is own or _first(new) != _first(own):
        new = _digits(new, key, back)
    return _fill(value, digits[:kept] + new)


def _first(digits: str) -> tuple[int, bool]:
    return (digits[0] > "0") + (digits[0] > "5"), re.fullmatch(TEN_DIGITS, digits) is not None


def _identity(value: str, key: bytes, back: bool) -> str:
    """A social security number; no area is 0, 666 or above 899, and no other part is 0."""
    area, group, serial = map(int, value.split("-"))
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    number, serial = divmod(permute(number, 898 * 99 * 9999, key, back), 9999)
    area, group = divmod(number, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _account_end(groups: str) -> int:
    """Where the bank account number that opens ``groups`` ends; 0 if its check digits are wrong."""
    while len(number := groups.replace(" ", "")) >= 15:
        if number[2:4] == _account_check(number[:2], number[4:]):
            return len(groups)
        groups = groups.rpartition(" ")[0]
    return 0


def _account_check(country: str, own: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in own + country + '00')) % 97:02}"


def _account(value: str, key: bytes, back: bool) -> str | None:
    """Keep country and form.  The groups that follow must not make the new number seem longer."""
    end = _account_end(value)
    if not end:
        return None
    own = value[4:end]
    while True:
        own = _characters(own, key, back)
        new = value[:2] + _account_check(value[:2], own.replace(" ", "")) + own + value[end:]
        if _account_end(new) == end:
            return new


def _address(value: str, key: bytes, back: bool) -> str | None:
    """An address of four numbers, or a longer one, which is written in its short form."""
    if ":" in value:
        try:
            number = int(ipaddress.IPv6Address(value)) - FIRST_ADDRESS
        except ValueError:
            return None
        return None if number < 0 else str(ipaddress.IPv6Address(
            FIRST_ADDRESS + permute(number, 2 ** 128 - FIRST_ADDRESS, key, back)))
    parts = [int(part) for part in value.split(".")]
    if max(parts) > 255 or value != ".".join(map(str, parts)):
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 2 ** 32, key, back).to_bytes(4, "big")))


def _day(year: str, month: str, day: str) -> int | None:
    """Days since ``FIRST_DAY``; years of two digits are those from 1950 to 2049."""
    century = 0 if len(year) == 4 else 2000 if year < "50" else 1900
    try:
        count = datetime.date(century + int(year), int(month), int(day)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    return count if 0 <= count < DAYS else None


def _date(value: str, key: bytes, back: bool) -> str | None:
    """Another date in the same order and widths.  Where day and month could be either way round, they
    still can be in the pseudonym."""
    mark = re.search(r"[^0-9]", value)[0]

    def form(parts: list[str]) -> tuple:
        if len(parts[0]) == 4:
            readings, rest = (_day(*parts), None), parts[1:]
        else:
            readings, rest = (_day(parts[2], parts[1], parts[0]), _day(parts[2], parts[0], parts[1])), parts[:2]
        widths = [len(part) for part in rest]
        zeros = [part[0] == "0" for part in rest] if min(widths) == 1 else []
        return [reading is not None for reading in readings], widths, zeros, readings

    parts = value.split(mark)
    *shape, readings = form(parts)
    day = next((reading for reading in readings if reading is not None), None)
    if day is None:
        return None
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 1, 0) if readings[0] is not None else (1, 2, 0)
    while True:
        day = permute(day, DAYS, key, back)
        date = datetime.date.fromordinal(FIRST_DAY + day)
        fields = (date.year, date.month, date.day)
        new = [str(fields[n]).zfill(len(part)) for n, part in zip(order, parts, strict=True)]
        if len(parts[2]) == 2 and len(parts[0]) == 2:
            if not 1950 <= date.year < 2050:
                continue
            new[2] = new[2][-2:]
        if list(form(new)[:3]) == shape:
            return mark.join(new)


@functools.lru_cache(maxsize=4096)
def _alphabet(character: str) -> str:
    """What a character may become: digits, letters of its case nearby in the code table, or only itself."""
    first = ord(character) // 32 * 32
    near = "0123456789" if character in "0123456789" else "".join(
        c for c in map(chr, range(first, first + 32)) if c.isalpha() and c.isupper() == character.isupper())
    return near if character in near else character


def _characters(value: str, key: bytes, back: bool) -> str:
    """Permute letters among letters and digits among digits, as one number in mixed bases."""
    alphabets = [_alphabet(c) for c in value]
    number, size = 0, 1
    for c, alphabet in zip(value, alphabets, strict=True):
        number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
    number, out = permute(number, size, key, back), []
    for alphabet in reversed(alphabets):
        number, digit = divmod(number, len(alphabet))
        out.append(alphabet[digit])
    return "".join(reversed(out))


FORMATS = {"card": _card, "phone": _phone, "address": _address, "mail": _characters, "date": _date,
           "identity": _identity, "account": _account}


def _other_cards(text: str, card: Callable[[str], str | None]) -> str:
    """``text`` with cards in unusual groups replaced: whole runs of digits first, then parts of them."""
    out, done, place, tried = [], 0, 0, 0
    while match := RUNS.search(text, place):
        start, place = match.start(), match.start() + 1
        groups = re.split(r"([ -])", match[0])
        for count in range(len(groups), 0, -2):
            value = "".join(groups[:count])
            whole = count == len(groups) and start >= tried
            if RUNS.fullmatch(value) and (whole or count < 2 * CARD_GROUPS) and (new := card(value)) is not None:
                out += [text[done:start], new]
                done = place = start + len(value)
                break
        tried = max(tried, match.end())
    return "".join([*out, text[done:]])


def replace_values(text: str, key: bytes, back: bool = False) -> tuple[str, dict[str, int]]:
    """``text`` with all valid values permuted, and how many of each kind."""
    counts = dict.fromkeys(FORMATS, 0)

    def pseudonym(kind: str, value: str) -> str | None:
        new = FORMATS[kind](value, key, back)
        counts[kind] += new is not None
        return new

    def mails(part: str) -> str:
        return MAILS.sub(lambda match: pseudonym("mail", match[0]), part) if "@" in part else part

    def numbers(stretch: re.Match) -> str:
        part, out, done, place = stretch[0], [], 0, 0
        while match := NUMBERS.search(part, place):
            # Digits right beside letters are part of a name or a digest, not a phone number.
            around = stretch.string[max(0, stretch.start() + match.start() - 1):stretch.start() + match.end() + 1]
            named = match.lastgroup == "phone" and match[0].isdigit() and re.search(r"[^\W\d]", around)
            new = None if named else pseudonym(match.lastgroup, match[0])
            if new is None:  # another value may start inside
                place = match.start() + 1
                continue
            out += [_other_cards(part[done:match.start()], functools.partial(pseudonym, "card")), new]
            done = place = match.end()
        return "".join([*out, _other_cards(part[done:], functools.partial(pseudonym, "card"))])

    def others(part: str) -> str:
        return mails(STRETCHES.sub(numbers, part)) if back else STRETCHES.sub(numbers, mails(part))

    # Account numbers and long addresses are set apart first, so that no part of them is taken for a phone number.
    out, done = [], 0
    for match in MIXED.finditer(text):
        if (new := pseudonym(match.lastgroup, match[0])) is not None:
            out += [others(text[done:match.start()]), new]
            done = match.end()
    return "".join([*out, others(text[done:])]), counts


def pseudonymize(key: str, back: bool = False) -> Callable[[Column], Column]:
    """A column function: text to a struct of the new text and the number of values by kind."""
    secret = hashlib.sha256(key.encode()).digest()

    def replace(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            new, counts = (None, dict.fromkeys(FORMATS, 0)) if text is None else replace_values(text, secret, back)
            rows.append((new, *counts.values()))
        return pd.DataFrame(rows, columns=["text", *(f"n_{kind}" for kind in FORMATS)])
    return F.pandas_udf(replace, RESULT)


def pseudonymize_documents_job(spark: SparkSession, tables_dir: str,
                               key: str = "replace this key before publishing") -> DataFrame:
    """All documents with personal values replaced."""
    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", pseudonymize(key)("text").alias("p")).select("doc_id", "p.*")
