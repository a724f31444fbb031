"""PII formats: detection patterns, validation and format-preserving permutations."""

import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from hearthrisk.llm.feistel import KeyedPermutation

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = "January February March April May June July August September October November December".split()

_DIGIT_PATTERN = re.compile("[0-9]")
_NUMBER_PATTERN = re.compile("[0-9]+")
_DATE_FIELD_PATTERN = re.compile("[0-9A-Za-z]+")
_MONTH_PATTERN = "|".join(MONTHS)
# Valid ranges for North American area and exchange codes, SSN fields, and IPv4 octets by digit count.
_PHONE_CODES = range(200, 1000)
_SSN_FIELD_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Separate alphabets ensure that a hexadecimal secret stays hexadecimal.
_SECRET_ALPHABETS = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)


class PiiFormat(NamedTuple):
    """A ``value`` pattern with a ``context`` prefix that is preserved. ``permute`` returns None for invalid values."""

    kind: str
    value: str
    permute: Callable[[str, KeyedPermutation], str | None]
    context: str = ""


def luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in account + country + '00')) % 97:02d}"


def _permute_card_number(value: str, permutation: KeyedPermutation) -> str | None:
    """Permute a card number, preserving the first digit (the card network) and recomputing the check digit."""
    first, *middle, check_digit = _DIGIT_PATTERN.findall(value)
    if check_digit != luhn_check_digit(first + "".join(middle)):
        return None
    payload = first + _permute_characters("".join(middle), permutation, "card")
    return _replace_matches(_DIGIT_PATTERN, value, payload + luhn_check_digit(payload))


def _permute_iban(value: str, permutation: KeyedPermutation) -> str | None:
    compact = value.replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if len(account) < 11 or check_digits != iban_check_digits(country, account):
        return None
    account = _permute_characters(account, permutation, f"iban {country}")
    return _replace_matches(
        re.compile("[^ ]"),
        value,
        country + iban_check_digits(country, account) + account,
    )


def _fields(
    value: str, ranges: Iterable, permutation: KeyedPermutation, tweak: str
) -> str | None:
    """Permute each numeric field within its range, preserving its width. Return None if any is out of range."""
    fields, ranges = _NUMBER_PATTERN.findall(value), list(ranges)
    if not all(int(field) in allowed for field, allowed in zip(fields, ranges)):
        return None
    numbers = permutation.symbols([int(field) for field in fields], ranges, tweak)
    return _replace_matches(
        _NUMBER_PATTERN,
        value,
        (str(number).zfill(len(field)) for number, field in zip(numbers, fields)),
    )


def _permute_ssn(value: str, permutation: KeyedPermutation) -> str | None:
    return _fields(value, _SSN_FIELD_RANGES, permutation, "ssn")


def _permute_ip_address(value: str, permutation: KeyedPermutation) -> str | None:
    widths = [len(octet) for octet in value.split(".")]
    return _fields(
        value, (_OCTET_RANGES[width] for width in widths), permutation, f"ip {widths}"
    )


def _permute_north_american_phone(value: str, permutation: KeyedPermutation) -> str:
    """Permute a phone number, keeping valid area and exchange codes valid and invalid ones invalid.

    A number prefixed with +1 is still PII even if one of its codes is mistyped.
    """
    digits = "".join(_DIGIT_PATTERN.findall(value))
    area = digits[:3]
    exchange = digits[3:6]
    line = digits[6:]
    code_ranges = [
        _PHONE_CODES if int(code) in _PHONE_CODES else range(_PHONE_CODES.start)
        for code in (area, exchange)
    ]
    permuted = _fields(
        f"{area}-{exchange}-{line}", [*code_ranges, range(10_000)], permutation, "phone"
    )
    return _replace_matches(_DIGIT_PATTERN, value, permuted.replace("-", ""))


def _permute_international_phone(value: str, permutation: KeyedPermutation) -> str:
    """Permute a phone number, preserving the first two digits (the country code or its prefix)."""
    digits = "".join(_DIGIT_PATTERN.findall(value))
    return _replace_matches(
        _DIGIT_PATTERN,
        value,
        digits[:2]
        + _permute_characters(digits[2:], permutation, f"phone {digits[:2]}"),
    )


def _make_date_permuter(*layouts: str) -> Callable[[str, KeyedPermutation], str | None]:
    """Build a date permuter that uses the first layout, such as ``ymd``, that parses to a valid date.

    A given date maps to the same pseudonym in every layout.
    """
    valid_ordinals = range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)

    def permute(value: str, permutation: KeyedPermutation) -> str | None:
        fields = _DATE_FIELD_PATTERN.findall(value)
        numbers = [
            MONTHS.index(field) + 1 if field in MONTHS else int(field)
            for field in fields
        ]
        for layout in layouts:
            try:
                ordinal = date(
                    *(numbers[layout.index(part)] for part in "ymd")
                ).toordinal()
            except ValueError:
                continue
            if ordinal in valid_ordinals:
                permuted = dict(
                    zip(
                        "ymd",
                        date.fromordinal(
                            *permutation.symbols([ordinal], [valid_ordinals], "date")
                        ).timetuple(),
                    )
                )
                formatted = (
                    (
                        MONTHS[permuted[part] - 1]
                        if field in MONTHS
                        else str(permuted[part]).zfill(len(field))
                    )
                    for part, field in zip(layout, fields)
                )
                return _replace_matches(_DATE_FIELD_PATTERN, value, formatted)
        return None

    return permute


def _permute_email(value: str, permutation: KeyedPermutation) -> str:
    """Permute an email address, preserving the top-level domain.

    Addresses that share a host, ignoring case, still share one afterwards.
    """
    local_part, domain = value.split("@")
    host, tld = domain.rsplit(".", 1)
    local_part = _permute_characters(local_part, permutation, "name")
    host = _permute_characters(host, permutation, "host")
    return f"{local_part}@{host}.{tld}"


def _permute_secret(value: str, permutation: KeyedPermutation) -> str:
    def get_secret_alphabet(character: str) -> str:
        return next(
            (alphabet for alphabet in _SECRET_ALPHABETS if character in alphabet),
            character,
        )

    return _permute_characters(value, permutation, "secret", get_secret_alphabet)


def _get_alphabet(character: str) -> str:
    """Return the characters of the same Unicode category in this character's block of 128 code points.

    A non-alphanumeric character is its own alphabet.
    """
    if not character.isalnum():
        return character
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    return "".join(
        other
        for other in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(other) == category
    )


def _permute_characters(
    value: str,
    permutation: KeyedPermutation,
    tweak: str,
    alphabet_fn: Callable[[str], str] = _get_alphabet,
) -> str:
    return "".join(
        permutation.symbols(
            value, [alphabet_fn(character) for character in value], tweak
        )
    )


def _replace_matches(
    pattern: re.Pattern, template: str, replacements: Iterable[str]
) -> str:
    """Replace successive matches of ``pattern`` with ``replacements``, preserving all separators."""
    remaining = iter(replacements)
    return pattern.sub(lambda _: next(remaining), template)


# If several formats match at the same position, the first valid one takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,24}",
        _permute_email,
    ),
    PiiFormat("secret", r"[0-9A-Z]{16}", _permute_secret, context="AKIA|ASIA"),
    PiiFormat(
        "secret", r"[0-9A-Za-z]{20,512}", _permute_secret, context="gh[pousr]_|sk-"
    ),
    PiiFormat(
        "secret",
        r"(?=[A-Za-z_/+-]{0,511}[0-9])[0-9A-Za-z_/+-]{8,512}",
        _permute_secret,
        context=r"""(?i:password|passwd|secret|(?:access_|auth_)?token|api[_-]?key)["']? ?[=:] ?["']?""",
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?)",
        _permute_iban,
    ),
    PiiFormat(
        "card",
        r"[2-9](?:[0-9]{12,18}|[0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))",
        _permute_card_number,
    ),
    PiiFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _permute_ssn),
    PiiFormat(
        "phone",
        r"\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
        _permute_north_american_phone,
        context=r"\+1[ .-]?",
    ),
    PiiFormat(
        "phone",
        r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}",
        _permute_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"[2-9](?:[ -]?[0-9]){7,14}",
        _permute_international_phone,
        context=r"\+",
    ),
    PiiFormat("ip_address", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _permute_ip_address),
    PiiFormat(
        "date", r"[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}", _make_date_permuter("ymd")
    ),
    PiiFormat(
        "date",
        rf"[0-9]{{1,2}}(?:\.[0-9]{{1,2}}\.| (?:{_MONTH_PATTERN}) )[0-9]{{4}}",
        _make_date_permuter("dmy"),
    ),
    PiiFormat(
        "date", r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", _make_date_permuter("mdy", "dmy")
    ),
    PiiFormat(
        "date",
        rf"(?:{_MONTH_PATTERN}) [0-9]{{1,2}}, [0-9]{{4}}",
        _make_date_permuter("mdy"),
    ),
)
