"""Replace PII with format-preserving pseudonyms.

Each value is detected by regex, validated, and mapped through a keyed permutation of all valid values of its type. The
text still reads naturally, distinct values never collide, and equal values get the same pseudonym in every document
without a lookup table or shuffle. Anyone with the key can restore the original values, so protect it as you would the
PII itself.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.batches import make_text_udf
from tillcast.llm.documents import TEXT_EXPR
from tillcast.llm.edits import EDITS_ARROW_TYPE, EDITS_TYPE, Edit, edited
from tillcast.llm.feistel import FeistelCipher
from tillcast.operators.columns import project

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US social security numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: Iterable[str]) -> str:
    """Replace the digits in ``value`` with ``digits``, preserving separators and letters."""
    digits = iter(digits)
    return re.sub("[0-9]", lambda _: next(digits), value)


def _permute_digits(cipher: FeistelCipher, digits: str, tweak: str) -> str:
    return f"{cipher.permute(int(digits), 10 ** len(digits), tweak):0{len(digits)}d}"


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving the first digit (the network) and recomputing the check digit."""
    digits = _extract_digits(value)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_digits(cipher, digits[1:-1], f"card {digits[0]}")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(value: str) -> str:
    rearranged = (value[4:] + value[:2] + "00").replace(" ", "")
    return f"{98 - int(''.join(str(int(char, 36)) for char in rearranged)) % 97:02d}"


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and any letters and recomputing the check digits."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if check_digits != _iban_check_digits(value) or not _extract_digits(account):
        return None
    account = _replace_digits(
        account, _permute_digits(cipher, _extract_digits(account), f"iban {country}")
    )
    return country + _iban_check_digits(f"{country}00{account}") + account


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in valid_values for part, valid_values in zip(parts, _SSN_PARTS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_symbols(parts, _SSN_PARTS, "ssn")
    )


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a year-first, DD.MM.YYYY or MM/DD/YYYY date. All three formats share one permutation of days."""
    separator = re.search("[-./]", value)[0]
    numbers = [int(part) for part in value.split(separator)]
    # A slash-separated date whose first number cannot be a month is day-first, so its pseudonym must be as well.
    is_slash_day_first = value[2] == "/" and numbers[0] > 12
    if value[2] != separator:
        field_order = ("year", "month", "day")
    elif separator == "." or is_slash_day_first:
        field_order = ("day", "month", "year")
    else:
        field_order = ("month", "day", "year")
    fields = dict(zip(field_order, numbers))
    try:
        date_value = date(**fields)
    except ValueError:
        return None
    if not FIRST_DAY <= date_value <= LAST_DAY:
        return None
    valid_ordinals = range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)
    while True:
        date_value = date.fromordinal(
            *cipher.permute_symbols([date_value.toordinal()], [valid_ordinals], "date")
        )
        if date_value.day > 12 or not is_slash_day_first:
            return separator.join(
                f"{getattr(date_value, field):02d}" for field in field_order
            )


def _pseudonymize_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    raw_octets = value.split(".")
    octets = [int(octet) for octet in raw_octets]
    alphabets = [_OCTETS_BY_LENGTH[len(octet)] for octet in raw_octets]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, alphabets, "ip")))


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the last ten digits, so a North American number maps the same way with or without its country code."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = max(len(digits) - 10, value.startswith("+"))
    return _replace_digits(
        value,
        digits[:prefix_len] + _permute_digits(cipher, digits[prefix_len:], "phone"),
    )


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an email's local part, preserving case and the positions of letters, digits and punctuation."""
    local_part, domain = value.split("@")
    char_classes = (string.ascii_lowercase, string.digits)
    alphabets = [
        next((char_class for char_class in char_classes if char in char_class), char)
        for char in local_part.lower()
    ]
    permuted = cipher.permute_symbols(
        local_part.lower(), alphabets, f"email {domain.lower()}"
    )
    return (
        "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(local_part, permuted)
        )
        + "@"
        + domain
    )


# Maps each PII type to its regex and the function that pseudonymizes a valid value. The first matching regex is used.
PII_TYPES: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": (
        r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}",
        _pseudonymize_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": (
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}",
        _pseudonymize_date,
    ),
    "ip_address": (r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        _pseudonymize_phone,
    ),
}

_PII_PATTERNS = "|".join(
    f"(?P<{pii_type}>{pattern})" for pii_type, (pattern, _) in PII_TYPES.items()
)
# A match must not be part of a longer word or dotted number, but a date may be followed by a time.
_CANDIDATE_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{_PII_PATTERNS})(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))",
    re.ASCII,
)
_PREFILTER_PATTERN = re.compile("[0-9@]")


def find_pseudonym_edits(text: str, cipher: FeistelCipher) -> Iterator[Edit]:
    """Yield an edit for each valid PII value, from left to right. Each pseudonym has the same length as its value."""
    match = _PREFILTER_PATTERN.search(text) and _CANDIDATE_PATTERN.search(text)
    while match:
        pseudonym = PII_TYPES[match.lastgroup][1](match[0], cipher)
        if pseudonym:
            yield Edit(match.start(), match.end(), pseudonym, match.lastgroup)
        # A valid value can start inside a false positive, such as a card number that follows a year.
        match = _CANDIDATE_PATTERN.search(
            text, match.end() if pseudonym else match.start() + 1
        )


def pseudonym_edits(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    """Return each row's ``doc_id``, original ``text``, and the ``edits`` that ``pseudonymize`` would apply."""

    def find_edits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(find_pseudonym_edits(text, cipher)) for text in texts.to_pylist()],
            EDITS_ARROW_TYPE,
        )

    return project(docs, ["doc_id"], text=TEXT_EXPR).withColumn(
        "edits", make_text_udf(find_edits, EDITS_TYPE)("text")
    )


def pseudonymize(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text``, ``n_pseudonyms`` and the replaced ``spans``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Matches that fail validation, such as
    a long number with a wrong check digit or the 31st of February, are left unchanged. Null text becomes an empty
    string. Rows are processed independently. Pass ``cipher.inverse()`` to restore the original values.
    """

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        texts_with_edits = [
            (text, list(find_pseudonym_edits(text, cipher)))
            for text in texts.to_pylist()
        ]
        result_type = pa.struct({"text": pa.string(), "edits": EDITS_ARROW_TYPE})
        return pa.array(
            [(edited(text, edits), edits) for text, edits in texts_with_edits],
            result_type,
        )

    pseudonymized_df = docs.select(
        "doc_id",
        make_text_udf(pseudonymize_batch, f"text string, edits {EDITS_TYPE}")(
            "text"
        ).alias("new"),
    )
    return project(
        pseudonymized_df,
        ["doc_id"],
        text="new.text",
        n_pseudonyms="CAST(size(new.edits) AS BIGINT)",
        spans="transform(new.edits, edit -> struct(edit.kind AS kind, edit.start AS start, edit.end AS end))",
    )
