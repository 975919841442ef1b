"""PII formats for pseudonymization, with the rules to detect, validate and permute each one.

Pseudonyms are format-preserving, so they still pass checksum and date validation. Matching takes linear time on any
text: only a secret's value has unbounded length, and it ends before the next key's `=` or `:`.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    floor,
    format_string,
    isnotnull,
    length,
    lit,
    month,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    substr,
    substring,
    transform,
    when,
    year,
)

from threadmill.llm.feistel import ALPHANUMERIC, HEXADECIMAL, Cipher, let

# Encode the 73,049 days of the years 1900 to 2099 as two mixed-radix digits.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4_297)
_SECRET_PREFIX_PATTERN = r"""(?i:(?:[a-z]{1,20}[_-]){0,3}(?:password|passwd|secret|token|api[_-]?key))["']? ?[=:] ?["']?"""
_ANY_DIGIT = tuple(string.digits)


@dataclass(frozen=True)
class PiiFormat:
    """Detection and rewrite rules for one PII format.

    `rewrite` is only applied to full matches of `pattern` that pass `is_valid`.

    `clues` are prefilter substrings: lines containing none of them are skipped. Set them only if every match contains
    at least one and a line has the same matches in isolation as within its text. A format without `clues` is matched
    against the whole text.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, Cipher], Column]
    is_valid: Callable[[Column], Column] = isnotnull
    clues: tuple[str, ...] = ()


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d+"), 0).cast("array<int>")


def _rewrite_after_prefix(
    prefix_pattern: str, rewrite: Callable[[Column, Cipher], Column]
) -> Callable[[Column, Cipher], Column]:
    """Wrap `rewrite` to preserve a leading match of `prefix_pattern` and rewrite only the rest."""
    return lambda value, cipher: let(
        regexp_extract(value, f"^(?:{prefix_pattern})", 0),
        lambda prefix: concat(
            prefix,
            let(
                substr(value, length(prefix) + 1),
                lambda suffix: rewrite(suffix, cipher),
            ),
        ),
    )


def _luhn_remainder(value: Column) -> Column:
    digits = reverse(regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>"))
    weighted = transform(digits, lambda digit, i: digit * (1 + i % 2))
    return (
        aggregate(
            weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
        )
        % 10
    )


def _rewrite_card_number(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a card number, keeping the first digit (industry identifier) and recomputing the Luhn check digit."""
    payload = concat(
        substring(value, 1, 1),
        cipher.scramble(substring(value, 2, length(value) - 2), "card"),
    )
    return let(
        payload,
        lambda payload: concat(
            payload, pmod(-_luhn_remainder(concat(payload, lit("0"))), lit(10))
        ),
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    characters = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    values = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        values, lit(0), lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97
    )
    return format_string("%02d", 98 - remainder)


def _rewrite_iban(value: Column, cipher: Cipher) -> Column:
    country = substring(value, 1, 2)
    account = cipher.scramble(substr(value, lit(5)), "iban", ALPHANUMERIC)
    return let(
        account,
        lambda account: concat(country, _iban_check_digits(country, account), account),
    )


def _is_valid_iban(value: Column) -> Column:
    return substring(value, 3, 2) == _iban_check_digits(
        substring(value, 1, 2), substr(value, lit(5))
    )


def _rewrite_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 001-899 except 666, group 01-99 and serial 0001-9999."""
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return let(
        cipher.permute(symbols, lit([898, 99, 9_999]), "ssn"),
        lambda parts: format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        ),
    )


def _rewrite_ip_address(value: Column, cipher: Cipher) -> Column:
    return array_join(
        cipher.permute(_extract_numbers(value), lit([256] * 4), "ip"), "."
    )


def _rewrite_email(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an email address, preserving only the top-level domain."""
    address, tld = (regexp_extract(value, r"(.*)(\.[^.]*)", group) for group in (1, 2))
    return concat(cipher.scramble(address, "email", ALPHANUMERIC), tld)


def _rewrite_phone(value: Column, cipher: Cipher) -> Column:
    return cipher.scramble(value, "phone")


def _rewrite_secret(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a secret. Letters after f use separate alphabets so that hexadecimal keys stay hexadecimal."""
    return cipher.scramble(
        value, "secret", (*HEXADECIMAL, "ghijklmnopqrstuvwxyz", "GHIJKLMNOPQRSTUVWXYZ")
    )


def build_date_format(layout: str) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099, given a `layout` of `yyyy`, `MM` and `dd`.

    A date maps to the same pseudonymized date in every layout.
    """
    fields = ("yyyy", "MM", "dd")
    pattern = "".join(
        r"\d" if character in "yMd" else f"[{character}]" for character in layout
    )
    high_radix, low_radix = _DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        parts = (
            substring(value, layout.index(field) + 1, len(field)) for field in fields
        )
        return datediff(concat_ws("-", *parts).try_cast("date"), lit(_FIRST_DAY))

    def rewrite(value: Column, cipher: Cipher) -> Column:
        symbols = let(
            to_day_offset(value),
            lambda offset: array(floor(offset / low_radix), offset % low_radix),
        )
        new_offset = let(
            cipher.permute(symbols, lit([high_radix, low_radix]), "date"),
            lambda parts: parts[0] * low_radix + parts[1],
        )
        # Format the fields directly, because `F.date_format` would convert through the session time zone.
        template = (
            layout.replace("yyyy", "%1$04x")
            .replace("MM", "%2$02x")
            .replace("dd", "%3$02x")
            .replace("x", "d")
        )
        return let(
            date_add(lit(_FIRST_DAY), new_offset.cast("int")),
            lambda new_date: format_string(
                template, year(new_date), month(new_date), dayofmonth(new_date)
            ),
        )

    return PiiFormat(
        "date",
        pattern,
        rewrite,
        lambda value: to_day_offset(value).between(0, high_radix * low_radix - 1),
        _ANY_DIGIT,
    )


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# If two formats match at the same position, the one listed first takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
        _rewrite_email,
        clues=("@",),
    ),
    # Require a digit in the pattern itself, because a match rejected later would hide other PII inside it.
    PiiFormat(
        "secret",
        _SECRET_PREFIX_PATTERN + r"(?=[A-Za-z_+/-]*+\d)[\w+/-]{8,}+",
        _rewrite_after_prefix(_SECRET_PREFIX_PATTERN, _rewrite_secret),
        clues=_ANY_DIGIT,
    ),
    PiiFormat(
        "secret",
        r"A[KS]IA[A-Z\d]{16}|gh[pousr]_[A-Za-z\d]{36}",
        _rewrite_after_prefix(".{4}", _rewrite_secret),
        clues=("AKIA", "ASIA", "_"),
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: [A-Z\d]{1,3})?)",
        _rewrite_iban,
        _is_valid_iban,
        clues=_ANY_DIGIT,
    ),
    PiiFormat(
        "card",
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        _rewrite_card_number,
        lambda value: _luhn_remainder(value) == 0,
        clues=_ANY_DIGIT,
    ),
    PiiFormat(
        "ssn",
        r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}",
        _rewrite_ssn,
        clues=_ANY_DIGIT,
    ),
    PiiFormat(
        "ip",
        rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
        _rewrite_ip_address,
        clues=_ANY_DIGIT,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        _rewrite_after_prefix(r"(?:\+1)?", _rewrite_phone),
        clues=_ANY_DIGIT,
    ),
    PiiFormat(
        "phone",
        r"\+[1-9](?:[ -]?\(?\d\)?){6,13}[ -]?\d",
        _rewrite_after_prefix(r"\+(?:1|\d\D*\d)", _rewrite_phone),
        clues=_ANY_DIGIT,
    ),
    build_date_format("yyyy-MM-dd"),
    build_date_format("dd.MM.yyyy"),
    build_date_format("MM/dd/yyyy"),
)
