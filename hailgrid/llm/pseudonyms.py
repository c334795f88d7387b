"""Replacing personal data by keyed pseudonyms of the same format, with built-in functions only."""

import string
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    upper,
    when,
)

from hailgrid.functions.columns import prevent_inlining, let, full_match
from hailgrid.llm.feistel import HEX_DIGITS, FeistelCipher, replace_matches
from hailgrid.llm.frames import temp_column_names

_DIGITS = (string.digits,)
_ALPHANUMERIC = (string.digits, string.ascii_lowercase)
_HEXTET = r"\p{XDigit}{1,4}"

# The 73,049 days of the years 1900 to 2099, as two digits.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# How dates are written. The first format that fits counts, so 03/04/2020 is in March.
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} \d{{4}}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, \d{{4}}",
}
# What stands before the secret part of a credential: the name of a setting, or an issuer's prefix.
_CREDENTIAL_KEY = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
_TOKEN_PREFIX = r"(?:AKIA|gh[pousr]_|sk-)"


class PiiType(NamedTuple):
    """`pseudonym` maps a match of `pattern` to its replacement, or to null if it is not valid."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def pseudonymize(docs: DataFrame, secret: str, *, text: str = "text") -> DataFrame:
    """Every row, with the personal data in its text replaced and listed in `pseudonyms`.

    `KINDS` says what is found. Numbers and dates must pass their checksum or range check, or they
    stay. A pseudonym is a valid value of the same kind and punctuation. It depends only on the
    value and the secret, so equal values stay linked across documents and runs, without a lookup
    table or a shuffle. Different values stay different. As in any permutation, a value may by
    chance be its own pseudonym: one date in 73,049 is. Names and postal addresses are not found.

    `pseudonyms` holds `(kind, pseudonym)` in the order of the text. A null or empty text stays as
    it is, with an empty list. Texts of any length are searched whole, and repeated rows are all
    kept. Other columns pass through, and an empty table stays empty.
    """
    cipher, (found,) = FeistelCipher(secret), temp_column_names(docs, "found")

    def examine(match: Column) -> Column:
        results = (
            when(
                full_match(match, kind.pattern),
                struct(
                    lit(name).alias("kind"),
                    kind.pseudonym(match, cipher).alias("pseudonym"),
                    match.alias("original"),
                ),
            )
            for name, kind in PII_TYPES.items()
        )
        return coalesce(*results)

    # A text with none of these characters cannot hold a match, and they are found much faster.
    searched = when(col(text).rlike("[0-9@=:_-]|AKIA"), col(text)).otherwise("")
    matches = regexp_extract_all(searched, lit(_PII_PATTERN), 0)
    replacements = transform(
        found, lambda item: coalesce(item["pseudonym"], item["original"])
    )
    valid = F.filter(found, lambda item: item["pseudonym"].isNotNull())
    rewritten = replace_matches(col(text), _PII_PATTERN, replacements)
    return (
        docs.withColumn(found, prevent_inlining(transform(matches, examine)))
        .withColumns(
            {
                text: when(size(valid) > 0, rewritten).otherwise(col(text)),
                "pseudonyms": transform(
                    valid, lambda item: item.dropFields("original")
                ),
            }
        )
        .drop(found)
    )


def _permute_part(
    value: Column,
    parts: str,
    cipher: FeistelCipher,
    alphabets: tuple[str, ...],
    tweak: str,
) -> Column:
    """Permute the second of the three groups into which the pattern `parts` cuts the value."""
    head, body, tail = (
        regexp_extract(value, rf"\A{parts}\z", group) for group in (1, 2, 3)
    )
    return concat(head, cipher.permute_characters(body, alphabets, tweak), tail)


def _extract_integers(value: Column, pattern: str = r"\d+") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Only the top-level domain stays."""
    return _permute_part(value, r"()(.*)(\.\w+)", cipher, _ALPHANUMERIC, "email")


def _pseudonymize_credential(value: Column, cipher: FeistelCipher) -> Column:
    """The name or prefix stays, and a hexadecimal secret stays hexadecimal."""
    lead = f"({_CREDENTIAL_KEY}|{_TOKEN_PREFIX})"
    as_hexadecimal, as_text = (
        _permute_part(value, f"{lead}(.*)()", cipher, alphabets, "credential")
        for alphabets in ((HEX_DIGITS,), _ALPHANUMERIC)
    )
    return when(full_match(value, f"{lead}[0-9a-f]+"), as_hexadecimal).otherwise(
        as_text
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """The last nine digits change, which links a number with and without its country code."""
    return _permute_part(value, r"(.*?)((?:\d\D*){9})()", cipher, _DIGITS, "phone")


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """The digit of the network stays, and the Luhn check digit is computed anew."""

    def luhn_remainder(number: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = transform(
            reverse(_extract_integers(number, r"\d")),
            lambda digit, place: when(place % 2 == 1, doubled[digit]).otherwise(digit),
        )
        return aggregate(terms, lit(0), lambda total, term: total + term) % 10

    def checked(payload: Column) -> Column:
        check = (10 - luhn_remainder(concat(payload, lit("0")))) % 10
        return concat(payload, check.cast("string"))

    payload = _permute_part(value, r"(\d)(.*)\d()", cipher, _DIGITS, "card")
    return when(luhn_remainder(value) == 0, let(payload, checked))


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """The country stays, and the two check digits are computed anew."""

    def append(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    def remainder_of(*parts: Column) -> Column:
        characters = regexp_extract_all(concat(*parts), lit(r"\w"), 0)
        return aggregate(characters, lit(0), append)

    def checked(account: Column) -> Column:
        check = 98 - remainder_of(account, country, lit("00"))
        return format_string("%s%02d%s", country, check, account)

    country = substring(value, 1, 2)
    account = substr(value, lit(5))
    valid = remainder_of(account, substring(value, 1, 4)) == 1
    return when(
        valid, let(cipher.permute_characters(account, _ALPHANUMERIC, "iban"), checked)
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Areas run from 001 to 899 without 666; neither group nor serial is ever zero."""
    area, group, serial = (_extract_integers(value)[part] for part in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    return when(
        valid, let(cipher.permute(digits, lit([898, 99, 9999]), "ssn"), written)
    )


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    octets = cipher.permute(_extract_integers(value), lit([256] * 4), "ipv4")
    written = array_join(octets.cast("array<string>"), ".")
    return when(array_max(_extract_integers(value)) < 256, written)


def _pseudonymize_hex_address(value: Column, cipher: FeistelCipher) -> Column:
    permuted = cipher.permute_characters(lower(value), (HEX_DIGITS,), "address")
    return let(
        permuted, lambda new: when(value.rlike("[A-F]"), upper(new)).otherwise(new)
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """One day gets the same pseudonym in every format."""
    n_high, n_low = _DAY_RADICES

    def reading(form: str, pattern: str) -> Column:
        day = datediff(try_to_date(value, form), lit(_FIRST_DAY))
        fits = full_match(value, pattern) & day.between(0, n_high * n_low - 1)
        return when(fits, struct(lit(form).alias("form"), day.alias("day")))

    def moved(read: Column) -> Column:
        def written(new: Column) -> Column:
            day = date_add(lit(_FIRST_DAY), new[0] * n_low + new[1])
            forms = (
                when(read["form"] == f, date_format(day, f)) for f in _DATE_FORMATS
            )
            return coalesce(*forms)

        digits = array(floor(read["day"] / n_low), read["day"] % n_low)
        permuted = cipher.permute(digits, lit([n_high, n_low]), "date")
        return when(read.isNotNull(), let(permuted, written))

    return let(
        coalesce(*(reading(*format_) for format_ in _DATE_FORMATS.items())), moved
    )


# Where patterns overlap, the earlier one counts. Repeats are bounded or possessive, so that the
# search is linear in the length of the text.
PII_TYPES = {
    "email": PiiType(
        r"[\p{L}\w.%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "credential": PiiType(
        rf"{_CREDENTIAL_KEY}(?=[^\s\d]{{0,63}}+\d)[\w/+!@#$%^&*-]{{8,1024}}+"
        rf"|{_TOKEN_PREFIX}[A-Za-z\d]{{16,255}}+",
        _pseudonymize_credential,
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?", _pseudonymize_iban
    ),
    "card": PiiType(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}", _pseudonymize_card
    ),
    "phone": PiiType(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){9,14}",
        _pseudonymize_phone,
    ),
    "ssn": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ipv4": PiiType(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4),
    "ipv6": PiiType(
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}"
        rf"|(?=\D{{0,3}}\d)\p{{XDigit}}{{4}}:(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}}",
        _pseudonymize_hex_address,
    ),
    "mac": PiiType(r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}", _pseudonymize_hex_address),
    "date": PiiType(
        "|".join(dict.fromkeys(_DATE_FORMATS.values())), _pseudonymize_date
    ),
}
_PII_PATTERN = r"(?<![A-Za-z\d])(?:{})(?:(?![A-Za-z\d])|(?=T\d\d:))".format(
    "|".join(kind.pattern for kind in PII_TYPES.values())
)
