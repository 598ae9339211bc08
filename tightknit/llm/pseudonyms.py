"""Format-preserving pseudonyms for personal data, in built-in functions only.

A value that passes its format's validation is read as a row of numbers, each below its own radix. A
keyed Feistel network permutes all such rows, and the result is written back in the same layout. A
pseudonym is thus as valid as the original, equal values stay linked across documents however they
are punctuated, different ones stay apart, and whoever holds the key can undo it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_prepend,
    array_repeat,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    format_string,
    get,
    inline,
    isnull,
    least,
    left,
    length,
    lit,
    month,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    year,
    zip_with,
)

from tightknit.functions.columns import int_div
from tightknit.llm.documents import array_sum, let

_FEISTEL_ROUNDS = 10
_DIGIT, _LETTER_OR_DIGIT = "[0-9]", "[0-9A-Za-z]"
# A number must not be part of a longer word, decimal or dotted sequence.
_BEFORE_NUMBER = r"(?<![0-9A-Za-z])(?<!\d\.)"
_AFTER_NUMBER = r"(?![0-9A-Za-z]|\.\d)"
# The days from 1900 to 2099 number 17 * 4297.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_YEAR = r"(?:19|20)\d\d"
# The area that social security numbers skip.
_INVALID_SSN_AREA = 666
# North American area and exchange codes are assigned from here to 999.
_MIN_ASSIGNED_PHONE_CODE = 200
_TRAILING_HEX = r"[0-9A-Fa-f]+\z"


@dataclass(frozen=True)
class _PiiFormat:
    """How to find one kind of value, read it as numbers below their radices, and write those back.

    ``read`` gives null for a value that is not valid.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced, kinds``: each text with pseudonyms for its personal data.

    These ``kinds`` are replaced, and all else is left as it is:

    - ``card``: payment card numbers with a right Luhn digit. The first digit stays.
    - ``phone``: North American numbers, after ``+1`` even those with an unassigned code.
    - ``international_phone``: other numbers that start with ``+``.
    - ``ssn``: US social security numbers that could be issued.
    - ``ip``: IPv4 addresses.
    - ``date``: real days from 1900 to 2099, as 2024-02-29, 29.02.2024 or 02/29/2024.
    - ``email``: the ASCII letters and digits before the ``@``.
    - ``credential``: 32 to 256 hexadecimal digits assigned to a token, key, secret or password.

    A null text stays null. Long texts count in full. Every row is treated on its own, so repeated
    rows and null ids come back as they are. Other columns are ignored.

    A digest of the key is part of the query plan, so guard plans and event logs like the key.
    """
    return _replace_pii(docs, key, inverse=False)


def reidentify(docs: DataFrame, key: str) -> DataFrame:
    """Undo ``pseudonymize`` with the same key. The columns are the same."""
    return _replace_pii(docs, key, inverse=True)


def feistel_permute(
    values: Column, radices: Column, tweak: Column, key: str, inverse: bool
) -> Column:
    """Permute an array of integers, each below its radix. The ``tweak`` picks the permutation.

    The halves are the even and the odd places. A round adds a keyed digest of one to the other.
    """
    secret = lit(sha256(key.encode()).hexdigest())

    def one_round(state: Column, number: Column) -> Column:
        resting = F.filter(state, lambda _, at: at % 2 != number % 2)
        parts = (
            part.cast("string") for part in (secret, tweak, radices, number, resting)
        )

        def moved(digest: Column, value: Column, at: Column) -> Column:
            drawn = sha2(concat(digest, at.cast("string")), 256)
            shift = conv(substring(drawn, 1, 15), 16, 10).cast("bigint")
            shifted = pmod(
                value - shift if inverse else value + shift, get(radices, at)
            )
            return when(at % 2 == number % 2, shifted).otherwise(value)

        digest = sha2(concat_ws("|", *parts), 256)
        return let(
            digest, lambda fixed: transform(state, lambda v, at: moved(fixed, v, at))
        )

    rounds = lit(sorted(range(_FEISTEL_ROUNDS), reverse=inverse))
    return aggregate(rounds, values.cast("array<bigint>"), one_round)


def _replace_pii(docs: DataFrame, key: str, inverse: bool) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    worded = "|".join(known.pattern for known in _ALPHANUMERIC_FORMATS)
    numbers = "|".join(known.pattern for known in _NUMERIC_FORMATS)
    pattern = rf"{worded}|(?=[\d+(]){_BEFORE_NUMBER}(?:{numbers}){_AFTER_NUMBER}"
    text = col("text")

    def rewritten(found: Column) -> Column:
        woven = _interleave(split(text, pattern), found.written)
        kinds = array_compact(found.kind)
        return struct(
            when(size(kinds) > 0, woven).otherwise(text).alias("text"),
            size(kinds).cast("bigint").alias("n_replaced"),
            array_sort(array_distinct(kinds)).alias("kinds"),
        )

    searched = when(text.rlike("[0-9@]"), text).otherwise("")
    values = regexp_extract_all(searched, lit(pattern), 0)
    found = transform(values, lambda value: _pseudonymize_value(value, key, inverse))
    return docs.select("doc_id", inline(array(let(found, rewritten))))


def _pseudonymize_value(value: Column, key: str, inverse: bool) -> Column:
    """``kind, written`` by the first format that accepts the value, else null and the value."""

    def attempt(index: int, known: _PiiFormat) -> Column:
        row = known.read(value).withField("index", lit(index))
        return when(value.rlike(f"^(?:{known.pattern})$"), row)

    def permuted(row: Column) -> Column:
        def write(numbers: Column) -> Column:
            written = when(isnull(row), value)
            for index, known in enumerate(_FORMATS):
                written = written.when(
                    row["index"] == index, known.write(value, numbers)
                )
            return written

        kind = get(lit([known.kind for known in _FORMATS]), row["index"])
        numbers = feistel_permute(row.numbers, row.radices, kind, key, inverse)
        return struct(kind.alias("kind"), let(numbers, write).alias("written"))

    return let(coalesce(*(attempt(*entry) for entry in enumerate(_FORMATS))), permuted)


def _mixed_radix_struct(numbers: Column, radices: Column) -> Column:
    """``numbers, radices``, or null unless every number is from 0 to below its radix."""

    def checked(row: Column) -> Column:
        fits = zip_with(
            row.numbers, row.radices, lambda n, radix: n.between(0, radix - 1)
        )
        return when(array_min(fits), row)

    numbers = numbers.cast("array<bigint>")
    radices = radices.cast("array<bigint>")
    return let(struct(numbers.alias("numbers"), radices.alias("radices")), checked)


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _interleave(gaps: Column, fillings: Column) -> Column:
    return concat_ws(
        "", zip_with(gaps, fillings, lambda gap, new: concat_ws("", gap, new))
    )


def _replace_last_digits(value: Column, digits: Column) -> Column:
    """The value with the string ``digits`` in the places of its last digits."""
    old = concat_ws("", _extract_matches(value, _DIGIT))
    new = concat(left(old, length(old) - length(digits)), digits)
    return _interleave(split(value, _DIGIT), _extract_matches(new, _DIGIT))


def _digits_to_string(digits: Column) -> Column:
    return concat_ws("", digits.cast("array<string>"))


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, _DIGIT).cast("array<bigint>")


def _base10_struct(digits: Column) -> Column:
    return _mixed_radix_struct(digits, array_repeat(lit(10), size(digits)))


def _luhn_check_digit(digits: Column) -> Column:
    def worth(digit: Column, at: Column) -> Column:
        return when(at % 2 == 0, 2 * digit % 10 + int_div(digit, 5)).otherwise(digit)

    return pmod(-array_sum(transform(reverse(digits), worth)), 10)


def _read_card(value: Column) -> Column:
    digits = _extract_digits(value)
    is_valid = _luhn_check_digit(F.slice(digits, 1, size(digits) - 1)) == element_at(
        digits, -1
    )
    return when(is_valid, _base10_struct(F.slice(digits, 2, size(digits) - 2)))


def _write_card(value: Column, numbers: Column) -> Column:
    check = _luhn_check_digit(array_prepend(numbers, _extract_digits(value)[0]))
    return _replace_last_digits(value, _digits_to_string(array_append(numbers, check)))


def _split_phone_number(value: Column) -> tuple[Column, Column, Column]:
    """The area code, the exchange code and the line number."""
    number = right(regexp_replace(value, r"\D", ""), lit(10)).cast("bigint")
    return int_div(number, 10**7), int_div(number, 10**4) % 1000, number % 10**4


def _phone_code_offset(code: Column) -> Column:
    return when(code < _MIN_ASSIGNED_PHONE_CODE, 0).otherwise(_MIN_ASSIGNED_PHONE_CODE)


def _phone_code_radix(code: Column) -> Column:
    return when(code < _MIN_ASSIGNED_PHONE_CODE, _MIN_ASSIGNED_PHONE_CODE).otherwise(
        1000 - _MIN_ASSIGNED_PHONE_CODE
    )


def _read_phone(value: Column) -> Column:
    """Assigned and unassigned codes are permuted apart, so that a pseudonym is just as valid."""
    *codes, line = _split_phone_number(value)
    numbers = array(*(code - _phone_code_offset(code) for code in codes), line)
    radices = array(*map(_phone_code_radix, codes), lit(10**4))
    is_phone = value.startswith("+") | (least(*codes) >= _MIN_ASSIGNED_PHONE_CODE)
    return when(is_phone, _mixed_radix_struct(numbers, radices))


def _write_phone(value: Column, numbers: Column) -> Column:
    area, exchange, _ = _split_phone_number(value)
    parts = (
        numbers[0] + _phone_code_offset(area),
        numbers[1] + _phone_code_offset(exchange),
        numbers[2],
    )
    return _replace_last_digits(value, format_string("%03d%03d%04d", *parts))


def _read_international(value: Column) -> Column:
    return _base10_struct(F.filter(_extract_digits(value), lambda _, at: at > 0))


def _write_international(value: Column, numbers: Column) -> Column:
    return _replace_last_digits(value, _digits_to_string(numbers))


def _read_ssn(value: Column) -> Column:
    """No part is zero, and areas end at 899."""
    area, group, serial = (split(value, "-")[part].cast("bigint") for part in range(3))
    numbers = array(
        area - 1 - (area > _INVALID_SSN_AREA).cast("int"), group - 1, serial - 1
    )
    return when(
        area != _INVALID_SSN_AREA, _mixed_radix_struct(numbers, lit([898, 99, 9999]))
    )


def _write_ssn(_: Column, numbers: Column) -> Column:
    area = numbers[0] + 1 + (numbers[0] + 1 >= _INVALID_SSN_AREA).cast("int")
    return format_string("%03d-%02d-%04d", area, numbers[1] + 1, numbers[2] + 1)


def _read_ip(value: Column) -> Column:
    return _mixed_radix_struct(split(value, r"\."), lit([256] * 4))


def _write_ip(_: Column, numbers: Column) -> Column:
    return concat_ws(".", numbers.cast("array<string>"))


def _date_format(pattern: str, order: str, layout: str) -> _PiiFormat:
    """``order`` puts the value's three numbers into the order year, month, day."""

    def read(value: Column) -> Column:
        iso = regexp_replace(value, r"(\d+)\D(\d+)\D(\d+)", order)
        day = datediff(iso.try_cast("date"), lit(_FIRST_DAY))
        parts = array(int_div(day, _DAY_RADICES[1]), day % _DAY_RADICES[1])
        return _mixed_radix_struct(parts, lit(list(_DAY_RADICES)))

    def write(_: Column, numbers: Column) -> Column:
        day = (numbers[0] * _DAY_RADICES[1] + numbers[1]).cast("int")
        date = date_add(lit(_FIRST_DAY), day)
        return format_string(layout, year(date), month(date), F.day(date))

    return _PiiFormat("date", pattern, read, write)


def _read_chars(part: Column, letters: int) -> Column:
    """A number for each digit, and for each letter of an alphabet of so many ``letters``."""
    chars = _extract_matches(part, _LETTER_OR_DIGIT)
    numbers = transform(chars, lambda char: F.ascii(char) - _base_code_point(char))
    radices = transform(chars, lambda char: when(char <= "9", 10).otherwise(letters))
    return _mixed_radix_struct(numbers, radices)


def _write_chars(part: Column, numbers: Column) -> Column:
    old = _extract_matches(part, _LETTER_OR_DIGIT)
    chars = zip_with(
        old, numbers, lambda char, number: F.char(_base_code_point(char) + number)
    )
    return _interleave(split(part, _LETTER_OR_DIGIT), chars)


def _read_email(value: Column) -> Column:
    return _read_chars(substring_index(value, "@", 1), letters=26)


def _write_email(value: Column, numbers: Column) -> Column:
    mailbox = _write_chars(substring_index(value, "@", 1), numbers)
    return concat_ws("@", mailbox, substring_index(value, "@", -1))


def _read_credential(value: Column) -> Column:
    return _read_chars(regexp_extract(value, _TRAILING_HEX, 0), letters=6)


def _write_credential(value: Column, numbers: Column) -> Column:
    digits = _write_chars(regexp_extract(value, _TRAILING_HEX, 0), numbers)
    return concat(regexp_replace(value, _TRAILING_HEX, ""), digits)


def _base_code_point(char: Column) -> Column:
    """The code of the first character of the same sort: a digit, a capital or a small letter."""
    return when(char <= "9", ord("0")).when(char <= "Z", ord("A")).otherwise(ord("a"))


_OCTET = r"(?:0|[1-9]\d{0,2})"
_ALPHANUMERIC_FORMATS = (
    _PiiFormat(
        "email",
        r"(?<![\p{L}\w.%+-])[\p{L}\w.%+-]{1,64}+@[\p{L}\w-]++(?:\.[\p{L}\w-]++){1,8}",
        _read_email,
        _write_email,
    ),
    _PiiFormat(
        "credential",
        r"""(?i:token|key|secret|password)["']? ?[=:] ?["']?[0-9A-Fa-f]{32,256}+(?![0-9A-Za-z])""",
        _read_credential,
        _write_credential,
    ),
)
_NUMERIC_FORMATS = (
    _PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}| \d{6} \d{4,5}|-\d{6}-\d{4,5})",
        _read_card,
        _write_card,
    ),
    _PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        _read_phone,
        _write_phone,
    ),
    _PiiFormat(
        "international_phone",
        r"\+[2-9](?:[ ().-]{0,2}\d){7,14}",
        _read_international,
        _write_international,
    ),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _read_ssn, _write_ssn),
    _PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _read_ip, _write_ip),
    _date_format(rf"{_YEAR}-\d\d-\d\d", "$1-$2-$3", "%1$04d-%2$02d-%3$02d"),
    _date_format(rf"\d\d\.\d\d\.{_YEAR}", "$3-$2-$1", "%3$02d.%2$02d.%1$04d"),
    _date_format(rf"\d\d/\d\d/{_YEAR}", "$3-$1-$2", "%2$02d/%3$02d/%1$04d"),
)
_FORMATS = _ALPHANUMERIC_FORMATS + _NUMERIC_FORMATS
