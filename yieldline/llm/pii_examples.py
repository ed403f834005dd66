"""Labelled training sentences for use without an annotated corpus. All values are synthetic."""

from __future__ import annotations

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Template placeholders: each is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "&": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
}

_PHONES = (
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "0## #### ####",
    "0# ## ## ## ##",
)
_NUMBERS = (
    "%#########",
    "0##########",
    "0###/#######",
    "%##-####",
    "%## ### ###",
    "#########",
)
_CARDS = (
    "4" + "#" * 15,
    "5" + "#" * 15,
    "37" + "#" * 13,
    "34## ###### #####",
    "4### #### #### ####",
)
_IBANS = (
    "DE00" + "#" * 18,
    "GB00 ^^^^ #### #### #### ##",
    "FR00" + " ####" * 5 + " ###",
)
_DATES = ("19##-0%-1#", "1#.0%.19##", "0%/2%/19##", "%/1#/200#", "201#-0%-2%")
_DIGESTS = ("&" * 32, "&" * 40, "&" * 64, "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&")
_KEYS = ("?" * 24, "?" * 40, "~~_" + "?" * 32, "?" * 42 + "==", "^^^^#^^#^^^^^#^^^^#^")
_PASSWORDS = ("~~~~~~~~", "^~~~~~##!", "??????????", "~~~~~~####", "~~~~_~~~~~")
_IDENTIFIERS = (
    "~" * 21,
    "^" + "~" * 26,
    "^" * 23,
    "~~~~~_~~~~~~~_~~~~_~~~#",
    "~~~/~~~~~/~~~~-~~~~~~-20##",
)
_OTHER_NUMBERS = (
    "19##-20##",
    "%.#.##",
    "%#.######",
    "1##.1#.1##.%#",
    "1#:3#:2#",
    "978-#-###-#####-#",
    "1# %# %# %#",
    "% ### ###",
    "20##-0%-1# 1#",
)
_GENERIC_PREFIXES = ("", "", "see ", "use ", "it is ", "note: ", "value = ")
_RECORD_PREFIXES = (
    "order ",
    "Invoice no. ",
    "SKU: ",
    "tracking number ",
    "ticket #",
    "total $",
    "serial ",
)

# Each case is (PII kind or None for negative examples, value templates, prefixes).
_CASES = (
    ("local_phone", _PHONES, _GENERIC_PREFIXES),
    (
        "local_phone",
        _PHONES + _NUMBERS,
        ("phone: ", "Tel. ", "call me at ", "mobile ", "Fax "),
    ),
    ("card_number", _CARDS, (*_GENERIC_PREFIXES, "card ", "Card number: ", "Visa ")),
    ("national_id", ("%##-##-####",), _GENERIC_PREFIXES),
    (
        "national_id",
        ("###-##-####", "#########", "### ## ####"),
        ("SSN: ", "tax id ", "passport "),
    ),
    ("iban", _IBANS, (*_GENERIC_PREFIXES, "IBAN: ", "account ")),
    (
        "birth_date",
        _DATES,
        ("born ", "born on ", "Date of birth: ", "DOB ", "geboren am "),
    ),
    (
        "ipv6",
        (":".join(["&&&&"] * 8), "2001:db8::&&&:&&&&", "fe80::&&&&"),
        (*_GENERIC_PREFIXES, "host "),
    ),
    (
        "secret",
        _DIGESTS + _KEYS,
        ('token = "', "API_KEY=", "secret: '", "Bearer ", "the key is "),
    ),
    (
        "password",
        _PASSWORDS,
        ("password: ", 'PASSWORD = "', "pwd=", "db_passwd = '", "Passwort: "),
    ),
    (
        "spelled_email",
        ("~~~~ [at] ~~~~~ [dot] ~~~", "~~.~~~~(at)~~~~~.~~"),
        (*_GENERIC_PREFIXES, "mail "),
    ),
    (None, _PHONES + _NUMBERS + _CARDS + _IBANS, _RECORD_PREFIXES),
    (None, _NUMBERS + _CARDS + _IBANS + ("%" + "#" * 15,), _GENERIC_PREFIXES),
    (
        None,
        _DATES + _OTHER_NUMBERS,
        (*_GENERIC_PREFIXES, "published ", "version ", "pages ", "ISBN "),
    ),
    (None, _OTHER_NUMBERS, (*_GENERIC_PREFIXES, "call at ", "host ", "phone sales ")),
    (
        None,
        _DIGESTS,
        (*_GENERIC_PREFIXES, "commit ", "sha256: ", 'checksum = "', "uuid="),
    ),
    (None, _IDENTIFIERS, (*_GENERIC_PREFIXES, "the key ", "token ", "author ")),
    (None, _PASSWORDS, ("name: ", 'colour = "', "mode=", "Subject: ", "note: ")),
    (
        None,
        ("<~~~~~~~~>", "${^^^^^^}", "********", "~~~~~~~~("),
        ("password: ", "pwd = "),
    ),
    (None, ("~~~~ (at) ~~~~~", "~~~~~~[at] ~~~~", "~~~(at) ##"), _GENERIC_PREFIXES),
)


def generate_synthetic_examples(
    spark: SparkSession, per_case: int = 200, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and labelled ``spans``, including hard negatives with no spans."""
    rng = random.Random(seed)
    examples = [
        _generate_example(*case, rng) for case in _CASES for _ in range(per_case)
    ]
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(examples)), schema))
    )


def _generate_example(
    kind: str | None, templates: tuple, prefixes: tuple, rng: random.Random
) -> dict:
    def fill_template(template: str) -> str:
        return "".join(
            rng.choice(_ALPHABETS.get(character, character)) for character in template
        )

    def generate_filler() -> str:
        return fill_template(
            "".join("~" * rng.randint(2, 8) + " " for _ in range(rng.randint(0, 5)))
        )

    value = fill_template(rng.choice(templates))
    prefix = generate_filler() + rng.choice(prefixes)
    value = {"card_number": _with_luhn_digit, "iban": _with_check_digits}.get(
        kind, str
    )(value)
    suffix = prefix[-1] if prefix.endswith(("'", '"')) else rng.choice(("", "", ","))
    text = f"{prefix}{value}{suffix} {generate_filler()}{fill_template('#')}"
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return {"text": text.upper() if rng.random() < 0.1 else text, "spans": spans}


def _with_luhn_digit(number: str) -> str:
    digits = [
        int(character) for character in reversed(number[:-1]) if character.isdigit()
    ]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return f"{number[:-1]}{-total % 10}"


def _with_check_digits(iban: str) -> str:
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    remainder = int("".join(str(int(character, 36)) for character in rotated)) % 97
    return f"{iban[:2]}{98 - remainder:02d}{iban[4:]}"
