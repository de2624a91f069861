"""Format-preserving pseudonymization of PII, using only built-in column functions.

A keyed permutation (``feistel``) maps each value that passes validation to another valid value of the same format.
Equal values get the same pseudonym in every document, regardless of punctuation, and distinct values never
collide. No lookup table or shuffle is needed. Anyone with the key can reverse the mapping.

| Type  | Validation                                     | Preserved                                   |
| ----- | ---------------------------------------------- | ------------------------------------------- |
| email | domain contains a dot                          | domain, punctuation, case, character class  |
| iban  | passes the mod-97 check                        | country code; check digits are recomputed   |
| card  | 13 to 19 digits and passes the Luhn check      | first digit; check digit is recomputed      |
| date  | valid date from 1900 to 2099                   | date format                                 |
| ssn   | area, group and serial are in issuable ranges  | issuable ranges                             |
| ip    | four octets, each at most 255                  | number of digits in each octet              |
| phone | North American, or + and 8 to 15 digits        | digits before the last ten; first after a + |
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from tickframe.functions.once import evaluate_once
from tickframe.llm.feistel import permuted, symbol

Permutation = Callable[[Column], Column]

_FIRST_DAY = "1900-01-01"
# The number of days from 1900 through 2099 factors as 17 * 4,297.
_DAY_RADIXES = (17, 4297)
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# Maps each regex to its date format. All formats are fixed-width.
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"\d\d-\d\d-\d{4}": "dd-MM-yyyy",
    rf"\d\d {_MONTH} \d{{4}}": "dd MMM yyyy",
    rf"\d\d-{_MONTH}-\d{{4}}": "dd-MMM-yyyy",
}
# Inclusive bounds of the contiguous digit and lowercase letter ranges in Latin-1.
_ALPHABETS = ("09", "az", "àö", "øþ")
_PERMUTED_CHARACTER = "[0-9A-Za-zÀ-Öà-öØ-Þø-þ]"
_WORD_CHARACTERS = "0-9A-Za-zÀ-ÖØ-öø-ÿ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


@dataclass(frozen=True)
class _PiiType:
    """A PII format. ``pseudonym`` returns null for values that match ``pattern`` but fail validation."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(text, pattern).cast("array<long>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = zip_with(
        split(text, pattern),
        replacements.cast("array<string>"),
        lambda prefix, repl: concat_ws("", prefix, repl),
    )
    return array_join(segments, "")


def _permute_digits(
    digits: Column, permute: Permutation, fixed: Column | int
) -> Column:
    symbols = transform(
        F.slice(digits, fixed + 1, size(digits)), lambda digit: symbol(digit, 0, 10)
    )
    return concat(F.slice(digits, 1, fixed), permute(symbols))


def _permute_alphanumerics(text: Column, permute: Permutation) -> Column:
    """Permute digits and letters within their alphabets. Case is preserved and does not affect the permutation."""

    def to_symbol(character: Column) -> Column:
        code = F.ascii(lower(character))
        bounds = ((ord(first), ord(last)) for first, last in _ALPHABETS)
        return coalesce(
            *(
                when(code <= last, symbol(code, first, last - first + 1))
                for first, last in bounds
            )
        )

    chars = _extract_matches(text, _PERMUTED_CHARACTER)
    new_chars = transform(
        permute(transform(chars, to_symbol)), lambda code: F.char(code)
    )
    cased = zip_with(
        chars,
        new_chars,
        lambda old, new: when(old == lower(old), new).otherwise(upper(new)),
    )
    return _replace_matches(text, _PERMUTED_CHARACTER, cased)


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat_ws("@", _permute_alphanumerics(local_part, permute), domain)


def _iban_remainder(country: Column, checksum: Column, account: Column) -> Column:
    values = transform(
        _extract_matches(concat(account, country, checksum), r"\w"),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    return aggregate(
        values,
        lit(0),
        lambda acc, value: (acc * when(value < 10, 10).otherwise(100) + value) % 97,
    )


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    country = substring(value, 1, 2)
    checksum = substring(value, 3, 2)
    account = substr(value, lit(5))

    def build_iban(account: Column) -> Column:
        return concat(
            country,
            format_string("%02d", 98 - _iban_remainder(country, lit("00"), account)),
            account,
        )

    is_valid = (_iban_remainder(country, checksum, account) == 1) & checksum.between(
        "02", "98"
    )
    return when(
        is_valid, evaluate_once(_permute_alphanumerics(account, permute), build_iban)
    )


def _with_luhn_digit(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit * 2 % 10 + floor(digit / 5)).otherwise(digit)

    total = aggregate(
        transform(reverse(digits), luhn_term),
        lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return array_append(digits, pmod(-total, lit(10)))


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    digits = _extract_numbers(value)
    payload = F.slice(digits, 1, size(digits) - 1)
    new_digits = evaluate_once(
        _permute_digits(payload, permute, fixed=1), _with_luhn_digit
    )
    return when(
        _with_luhn_digit(payload) == digits, _replace_matches(value, r"\d", new_digits)
    )


def _pseudonymize_date(value: Column, permute: Permutation) -> Column:
    periods, days = _DAY_RADIXES
    first_day = lit(_FIRST_DAY).cast("date")

    def with_detected_format(func: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(value.rlike(pattern), func(fmt))
                for pattern, fmt in _DATE_FORMATS.items()
            )
        )

    def permute_day(offset: Column) -> Column:
        new_parts = permute(
            array(
                symbol(floor(offset / days), 0, periods), symbol(offset % days, 0, days)
            )
        )
        date = evaluate_once(
            new_parts,
            lambda parts: date_add(first_day, (parts[0] * days + parts[1]).cast("int")),
        )
        formatted = evaluate_once(
            date, lambda date: with_detected_format(partial(date_format, date))
        )
        return when(offset.between(0, periods * days - 1), formatted)

    return evaluate_once(
        datediff(with_detected_format(partial(try_to_date, value)), first_day),
        permute_day,
    )


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    area, group, serial = (_extract_numbers(value, r"\d+")[index] for index in range(3))
    # Area 666 is never issued, so map 899 to it during the permutation to keep the range contiguous.
    symbols = array(
        symbol(when(area == 899, 666).otherwise(area), 1, 898),
        symbol(group, 1, 99),
        symbol(serial, 1, 9999),
    )
    return evaluate_once(
        permute(symbols),
        lambda ssn: format_string(
            "%03d-%02d-%04d", when(ssn[0] == 666, 899).otherwise(ssn[0]), ssn[1], ssn[2]
        ),
    )


def _pseudonymize_ip(value: Column, permute: Permutation) -> Column:
    def to_symbol(octet: Column) -> Column:
        return (
            when(octet < 10, symbol(octet, 0, 10))
            .when(octet < 100, symbol(octet, 10, 90))
            .otherwise(symbol(octet, 100, 156))
        )

    return array_join(
        permute(transform(_extract_numbers(value, r"\d+"), to_symbol)).cast(
            "array<string>"
        ),
        ".",
    )


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    digits = _extract_numbers(value)
    prefix_length = greatest(size(digits) - 10, value.startswith("+").cast("int"))
    new_digits = _permute_digits(digits, permute, prefix_length)
    return when(size(digits).between(8, 15), _replace_matches(value, r"\d", new_digits))


_MAILBOX = f"[{_WORD_CHARACTERS}][{_WORD_CHARACTERS}._%+-]{{0,63}}+"
_EMAIL = _PiiType(
    "email",
    _MAILBOX + r"@(?:[A-Za-z0-9-]{1,63}+\.){1,10}[A-Za-z]{2,24}",
    _pseudonymize_email,
)
_NUMERIC_PII_TYPES = (
    _PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    _PiiType(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    _PiiType("date", "|".join(_DATE_FORMATS), _pseudonymize_date),
    _PiiType("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn),
    _PiiType("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymize_ip),
    _PiiType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{8,15}|\+[2-9](?:[ .-]?\d){7,12}",
        _pseudonymize_phone,
    ),
)
_PII_TYPES = (_EMAIL, *_NUMERIC_PII_TYPES)
# A match must not be part of a longer word or number, though a date may be followed by a time. The lookahead
# avoids trying every pattern on ordinary words.
_NUMBER_START = r"(?=[\d+(]|[A-Z][A-Z]\d)(?<!\d[.-])"
_NUMBER_END = r"(?!(?!T\d\d:)[A-Za-z0-9]|[.-]\d)"
_ANY_NUMBER = "|".join(pii_type.pattern for pii_type in _NUMERIC_PII_TYPES)
_CANDIDATE = f"(?<![{_WORD_CHARACTERS}])(?:{_EMAIL.pattern}|{_NUMBER_START}(?:{_ANY_NUMBER}){_NUMBER_END})"


def pseudonymize_text(text: Column | str, key: str, inverse: bool = False) -> Column:
    """Return a struct of the pseudonymized ``text`` and ``kinds``, the PII types replaced in order of appearance.

    Text length is preserved, and candidates that fail validation are left unchanged. Null text stays null, with
    empty ``kinds``. Set ``inverse`` with the same key to restore the original values. The key appears as a literal
    in the query plan, so treat plans and event logs as secret too.
    """
    text = col(text) if isinstance(text, str) else text

    def pseudonymize_match(value: Column) -> Column:
        def try_pii_type(pii_type: _PiiType) -> Column:
            permute = partial(
                permuted, key=lit(f"{pii_type.name}:{key}"), inverse=inverse
            )
            replacement = struct(
                lit(pii_type.name).alias("kind"),
                value.alias("old"),
                pii_type.pseudonym(value, permute).alias("new"),
            )
            return when(value.rlike(f"^(?:{pii_type.pattern})$"), replacement)

        return coalesce(*map(try_pii_type, _PII_TYPES))

    def apply_replacements(matches: Column) -> Column:
        values = transform(matches, lambda match: coalesce(match["new"], match["old"]))
        return struct(
            when(size(matches) > 0, _replace_matches(text, _CANDIDATE, values))
            .otherwise(text)
            .alias("text"),
            F.filter(matches, lambda match: match["new"].isNotNull())
            .getField("kind")
            .alias("kinds"),
        )

    return evaluate_once(
        transform(
            _extract_matches(coalesce(text, lit("")), _CANDIDATE), pseudonymize_match
        ),
        apply_replacements,
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize ``text``, keeping all rows and columns. Rows are processed independently, regardless of id."""
    return docs.withColumn("text", pseudonymize_text("text", key)["text"])
