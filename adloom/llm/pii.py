"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each match that passes validation for its PII type, such as a check digit or calendar check, is
mapped to a valid value of the same format by a keyed permutation. The mapping is deterministic
and one-to-one across documents and runs, and needs no lookup table or shuffle. Anyone with the
key can reverse it, so this is pseudonymisation, not anonymisation.

A value also maps consistently across formats. The exception is a date whose format fits only some
dates, such as ``3 March 1985`` or ``29/02/2024``: it is permuted within that subset.
"""

import logging
import re
import unicodedata
from collections.abc import Callable, Collection
from datetime import date
from ipaddress import IPv6Address

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from adloom.llm.batches import map_arrow_batches
from adloom.llm.feistel import FeistelCipher

SECRET_CONFIG_KEY = "spark.adloom.pii.secret"

_INSECURE_DEFAULT_KEY = b"public key for trial runs"
_RESULT_SCHEMA = (
    "struct<text string, spans array<struct<kind string, start int, length int>>>"
)
_DIGITS = "0123456789"
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_CHARS_PER_CHUNK = 128
_MONTHS = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)
_SHORT_MONTHS = tuple(month[:3] for month in _MONTHS)

# Match a number only if it is not adjacent to a letter, a digit or a group of a longer number.
_STANDALONE_TEMPLATE = r"(?<!\w)(?<![0-9][./-])(?:{})(?!\w|[./-][0-9])"
# Keywords that precede a credential, and the prefixes of well-known access keys.
_SECRET_KEYWORD_PATTERN = "token|password|passwd|secret|api[_-]?key|access[_-]?key"
_KEY_PREFIX_PATTERN = "AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-"
# Every PII type contains one of these, so most texts and lines can skip the full regex scan.
_PREFILTER_PATTERN = (
    f"[0-9@]|(?i:{_SECRET_KEYWORD_PATTERN}|:[:a-f]|-[a-f][a-f]-)|{_KEY_PREFIX_PATTERN}"
)


def get_secret_key(spark: SparkSession) -> bytes:
    """Return the key from the Spark config, or warn and fall back to an insecure default."""
    if key := spark.conf.get(SECRET_CONFIG_KEY, None):
        return key.encode()
    logging.getLogger(__name__).warning(
        "%s is not set: anyone can undo the pseudonyms", SECRET_CONFIG_KEY
    )
    return _INSECURE_DEFAULT_KEY


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] | None = None,
    undo: bool = False,
    text_column: str = "text",
    spans_column: str | None = "pii_spans",
) -> DataFrame:
    """Replace PII in ``text_column`` with pseudonyms, or restore the originals if ``undo`` is set.

    ``kinds`` selects PII types from ``PII_RULES`` and defaults to all of them. Text length and
    everything outside the replaced values are preserved. ``spans_column`` lists each replacement's
    ``kind``, zero-based ``start`` and ``length`` in code points, overwriting any column of that
    name. Null text stays null and has no spans. All rows and other columns pass through.
    """
    if unknown_kinds := set(kinds or ()) - set(PII_RULES):
        raise ValueError(
            f"unknown kinds of personal data: {', '.join(sorted(unknown_kinds))}"
        )
    cipher = FeistelCipher(key, inverse=undo)
    rules = [
        (kind, re.compile(pattern), replace)
        for kind, (pattern, replace) in PII_RULES.items()
        if kinds is None or kind in kinds
    ]

    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "length": pa.int32()}
        )
        results = [None] * len(texts)
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            results[row_index] = _replace_pii(texts[row_index].as_py(), rules, cipher)
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
        )

    text = col(text_column).cast("string")
    result = map_arrow_batches(text, _RESULT_SCHEMA, pseudonymise_batch)
    spans = {spans_column: coalesce(result["spans"], array())} if spans_column else {}
    return docs.withColumns({text_column: coalesce(result["text"], text), **spans})


def _replace_pii(
    text: str, rules: list[tuple], cipher: FeistelCipher
) -> tuple[str, list[tuple]] | None:
    """Return the new text and its spans, or ``None`` if it has no PII. Earlier rules take priority."""
    lines, spans, offset = text.split("\n"), [], 0
    for line_index, line in enumerate(lines):
        if re.search(_PREFILTER_PATTERN, line):
            characters = list(line)
            replaced_mask = bytearray(len(line))
            for kind, pattern, replace in rules:
                for match in pattern.finditer(line):
                    start, stop = match.span(match.lastgroup or 0)
                    if not any(replaced_mask[start:stop]) and (
                        replacement := replace(line[start:stop], cipher)
                    ):
                        characters[start:stop], replaced_mask[start:stop] = (
                            replacement,
                            b"\1" * len(replacement),
                        )
                        spans.append((kind, offset + start, len(replacement)))
            lines[line_index] = "".join(characters)
        offset += len(line) + 1
    return (
        ("\n".join(lines), sorted(spans, key=lambda span: span[1])) if spans else None
    )


def _char_alphabet(character: str) -> str:
    """Return an alphanumeric's substitution alphabet: its Unicode category within its block."""
    if not character.isalnum():
        return character
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    block = map(chr, range(block_start, block_start + 128))
    return "".join(
        candidate for candidate in block if unicodedata.category(candidate) == category
    )


def _permute_alphanumerics(
    text: str,
    cipher: FeistelCipher,
    tweak: str,
    get_alphabet: Callable[[str], str] = _char_alphabet,
) -> str:
    """Permute the letters and digits of ``text``. Punctuation is ignored and left in place."""
    chunks = (
        text[start : start + _CHARS_PER_CHUNK]
        for start in range(0, len(text), _CHARS_PER_CHUNK)
    )
    alphabets = {character: get_alphabet(character) for character in set(text)}
    return "".join(
        "".join(
            cipher.permute_fields(
                chunk, [alphabets[character] for character in chunk], tweak
            )
        )
        for chunk in chunks
    )


def _pseudonymise_email(text: str, cipher: FeistelCipher) -> str:
    address, _, tld = text.rpartition(".")
    return f"{_permute_alphanumerics(address, cipher, 'email')}.{tld}"


def _pseudonymise_access_key(text: str, cipher: FeistelCipher) -> str:
    prefix = re.match(_KEY_PREFIX_PATTERN, text)[0]
    return prefix + _permute_alphanumerics(text[len(prefix) :], cipher, "access key")


def _pseudonymise_secret(text: str, cipher: FeistelCipher) -> str | None:
    hex_digits = _DIGITS + "abcdef"
    if not any(map(str.isalnum, text)):
        return None
    if not text.strip(hex_digits):
        return _permute_alphanumerics(text, cipher, "secret", lambda _: hex_digits)
    # Hex secrets use a separate permutation, so cycle-walk until the result is not all hex.
    while not (text := _permute_alphanumerics(text, cipher, "secret")).strip(
        hex_digits
    ):
        continue
    return text


def _luhn_check_digit(payload: str) -> str:
    digits = [int(digit) for digit in reversed(payload) if digit in _DIGITS]
    return str(
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )


def _pseudonymise_card(text: str, cipher: FeistelCipher) -> str | None:
    if _luhn_check_digit(text[:-1]) != text[-1]:
        return None
    payload = text[0] + _permute_alphanumerics(text[1:-1], cipher, "card")
    return payload + _luhn_check_digit(payload)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(character, 36)) for character in account.replace(" ", "") + country
    )
    return f"{98 - int(number) * 100 % 97:02d}"


def _pseudonymise_iban(text: str, cipher: FeistelCipher) -> str | None:
    country = text[:2]
    check_digits = text[2:4]
    account = text[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_alphanumerics(account, cipher, "iban")
    return country + _iban_check_digits(country, account) + account


def _pseudonymise_ssn(text: str, cipher: FeistelCipher) -> str | None:
    fields = [int(field) for field in text.split("-")]
    domains = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
    if not all(field in domain for field, domain in zip(fields, domains)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*cipher.permute_fields(fields, domains, "ssn"))


def _pseudonymise_ipv4(text: str, cipher: FeistelCipher) -> str | None:
    octets = text.split(".")
    octet_ranges = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    if not all(
        int(octet) in octet_range for octet, octet_range in zip(octets, octet_ranges)
    ):
        return None
    return ".".join(
        map(str, cipher.permute_fields(list(map(int, octets)), octet_ranges, "ip"))
    )


def _hex_alphabet(character: str) -> str:
    """Return a hex digit's substitution alphabet. Any other character maps to itself."""
    return next(
        (
            alphabet
            for alphabet in (_DIGITS, "abcdef", "ABCDEF")
            if character in alphabet
        ),
        character,
    )


def _pseudonymise_mac(text: str, cipher: FeistelCipher) -> str:
    return _permute_alphanumerics(text, cipher, "mac", _hex_alphabet)


def _pseudonymise_ipv6(text: str, cipher: FeistelCipher) -> str | None:
    try:
        IPv6Address(text)
    except ValueError:
        return None
    # Never add or remove leading zeros, so that all abbreviations of an address map consistently.
    scope, groups = text[:4], text[4:]
    alphabets = list(groups)
    for match in re.finditer("[^0:][^:]*", groups):
        first, *rest = map(_hex_alphabet, match[0])
        alphabets[match.start() : match.end()] = [first.lstrip("0"), *rest]
    return scope + "".join(cipher.permute_fields(groups, alphabets, "ipv6"))


def _infer_date_order(first_field: str, separator: str) -> tuple[str, str, str]:
    """Infer a date's field order from its first field and the separator that follows it."""
    if first_field.isalpha() or (separator == "/" and int(first_field) <= 12):
        return "month", "day", "year"
    return (
        ("year", "month", "day") if len(first_field) == 4 else ("day", "month", "year")
    )


def _format_date_field(original: str, value: int) -> str:
    if original.isdigit():
        return str(value).zfill(len(original))
    return (_SHORT_MONTHS if len(original) == 3 else _MONTHS)[value - 1]


def _pseudonymise_date(text: str, cipher: FeistelCipher) -> str | None:
    parts = re.split(r"(\W+)", text)
    fields = parts[::2]
    order = _infer_date_order(*parts[:2])
    values = (int(f) if f.isdigit() else _SHORT_MONTHS.index(f[:3]) + 1 for f in fields)
    try:
        day = date(**dict(zip(order, values, strict=True)))
    except ValueError:
        return None
    # Cycle-walk until the date has the same field widths and inferred field order as the input.
    while True:
        day = date.fromordinal(
            *cipher.permute_fields([day.toordinal()], [_DATE_ORDINALS], "date")
        )
        parts[::2] = (
            _format_date_field(old, getattr(day, name))
            for old, name in zip(fields, order)
        )
        widths_match = all(len(new) == len(old) for new, old in zip(parts[::2], fields))
        if widths_match and _infer_date_order(*parts[:2]) == order:
            return "".join(parts)


def _pseudonymise_phone(text: str, cipher: FeistelCipher) -> str | None:
    if not 8 <= sum(map(str.isdigit, text)) <= 15:
        return None
    country_code = re.match(r"\+[0-9]{1,3}(?![0-9])|\+[0-9]|", text)[0]
    return country_code + _permute_alphanumerics(
        text[len(country_code) :], cipher, "phone"
    )


_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_HEX_PATTERN = "[0-9A-Fa-f]"

# PII type -> (regex, validate-and-replace function). A named group, if any, captures the value.
PII_RULES: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (r"(?<![\w.%+-])[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}", _pseudonymise_email),
    "access_key": (
        rf"(?<![\w-])(?:{_KEY_PREFIX_PATTERN})[A-Za-z0-9][A-Za-z0-9_-]{{15,}}",
        _pseudonymise_access_key,
    ),
    "secret": (
        rf"""(?i:{_SECRET_KEYWORD_PATTERN})["']? ?(?:= ?["']?|: ?["'])(?P<value>[^\s"']{{7,}}\w)""",
        _pseudonymise_secret,
    ),
    # Only global, unique local and link-local addresses: others would match code such as x[1::2].
    "ipv6": (
        rf"(?<![\w:])(?:[23]{_HEX_PATTERN}|[fF][c-eC-E]){_HEX_PATTERN}{{2}}(?:::?{_HEX_PATTERN}{{1,4}}){{1,7}}"
        r"(?!\w|[.:]\w)",
        _pseudonymise_ipv6,
    ),
    "mac": (
        rf"(?<![\w:-]){_HEX_PATTERN}{{2}}([:-])(?:{_HEX_PATTERN}{{2}}\1){{4}}{_HEX_PATTERN}{{2}}(?!\w|[:-]\w)",
        _pseudonymise_mac,
    ),
    "iban": (
        _STANDALONE_TEMPLATE.format(
            "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        _pseudonymise_iban,
    ),
    "card": (
        _STANDALONE_TEMPLATE.format(
            "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
        ),
        _pseudonymise_card,
    ),
    "ssn": (
        _STANDALONE_TEMPLATE.format("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _pseudonymise_ssn,
    ),
    "ip": (
        r"(?<!\w)(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])",
        _pseudonymise_ipv4,
    ),
    "date": (
        rf"(?<!\w)(?<![0-9]\.)(?:{_YEAR_PATTERN}([./-])[0-9]{{2}}\1[0-9]{{2}}"
        rf"|[0-9]{{1,2}}([./-])[0-9]{{1,2}}\2{_YEAR_PATTERN}"
        rf"|[0-9]{{1,2}}([ -]){_MONTH_PATTERN}\3{_YEAR_PATTERN}"
        rf"|{_MONTH_PATTERN}\.? [0-9]{{1,2}},? {_YEAR_PATTERN})(?![0-9])",
        _pseudonymise_date,
    ),
    "phone": (
        _STANDALONE_TEMPLATE.format(
            r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|(?:[0-9]{3}[.-]){2})[0-9]{4}"
            r"|\+[0-9]{8,15}|\+[0-9]{1,3}(?:[ -][0-9]{1,8}){1,5}"
        ),
        _pseudonymise_phone,
    ),
}
