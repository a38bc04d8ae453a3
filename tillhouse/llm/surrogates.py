"""Column expressions that generate PII surrogates from a keyed seed, preserving kind, script, gender and format."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    format_string,
    get,
    greatest,
    initcap,
    left,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm.pii_entities import (
    FEMALE,
    FEMALE_SURNAME,
    MALE,
    NAME_KINDS,
    SCRIPT_LEXICONS,
    SURNAME,
    ScriptLexicon,
    is_case_insensitive,
    ignores_separators,
)
from tillhouse.llm.tables import evaluate_once

# Collision limits. After the first, names are synthesised instead of drawn from the lexicon; after the second, values
# gain a digit per attempt. Both grow the candidate space geometrically, so even an exhausted format gets a free value.
LISTED_NAME_ATTEMPTS = 2
EXACT_FORMAT_ATTEMPTS = 12

# Maps each character class to the first and last character of its replacement range.
_REPLACEMENTS = {
    r"\p{N}": "09",
    r"[\p{IsCyrillic}&&\p{Lu}]": "АЯ",
    r"\p{IsCyrillic}": "ая",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΡ",
    r"\p{IsGreek}": "αρ",
    r"\p{IsHebrew}": "את",
    r"\p{IsArabic}": "اغ",
    r"\p{IsDevanagari}": "कह",
    r"\p{IsHiragana}": "あん",
    r"\p{IsKatakana}": "アン",
    r"\p{IsHangul}": "가곿",
    r"\p{IsHan}": "一仿",
    r"\p{Lu}": "AZ",
    r"\p{L}": "az",
}
_HEXADECIMAL_REPLACEMENTS = {"[a-f]": "af", "[A-F]": "AF"}
_HMAC_BLOCK_BYTES = 64


def hmac_sha256(secret: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``message``."""
    key = secret.encode()
    key = (
        key if len(key) <= _HMAC_BLOCK_BYTES else hashlib.sha256(key).digest()
    ).ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner, outer = (lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return sha2(
        concat(outer, unhex(sha2(concat(inner, message.cast("binary")), 256))), 256
    )


def generate_candidate(
    kind: Column, identity: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a candidate surrogate in the same normalised form as ``identity``."""

    def apply_format_rules(randomized: Column) -> Column:
        prefix = left(identity, lit(2))
        by_kind = {
            ("email",): concat(
                regexp_extract(randomized, r".*\.", 0),
                substring_index(identity, ".", -1),
            ),
            ("card",): _append_luhn_digit(
                concat(prefix, substring(randomized, 3, length(identity) - 3))
            ),
            ("iban",): _build_iban(prefix, substr(randomized, lit(5))),
            ("phone", "ssn"): overlay(
                randomized, _random_choice("2345678", seed, lit(-1)), 1
            ),
            ("ipv4",): _generate_ipv4_address(identity, seed),
            ("street",): _generate_street_address(identity, randomized, seed, attempt),
        }
        formatted = coalesce(
            *(when(kind.isin(*kinds), value) for kinds, value in by_kind.items())
        )
        return coalesce(when(attempt < EXACT_FORMAT_ATTEMPTS, formatted), randomized)

    extra_digits = greatest(attempt - EXACT_FORMAT_ATTEMPTS + 1, lit(0))
    structured = evaluate_once(
        _randomize_characters(identity, seed, extra_digits), apply_format_rules
    )
    return when(kind.isin(*NAME_KINDS), _name(kind, identity, seed, attempt)).otherwise(
        structured
    )


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format ``surrogate`` with the separators or letter case of the original ``mention``."""

    def fill_segment(segment: Column, index: Column) -> Column:
        return concat(
            regexp_replace(segment, "[0-9A-Z]", ""), substring(surrogate, index + 1, 1)
        )

    def match_case(character: Column, index: Column) -> Column:
        return when(
            substring(mention, index + 1, 1).rlike(r"\p{Lu}"), upper(character)
        ).otherwise(character)

    segments = regexp_extract_all(mention, lit("[^0-9A-Z]*[0-9A-Z]"), 0)
    with_separators = concat_ws(
        "", transform(segments, fill_segment), substr(surrogate, F.size(segments) + 1)
    )
    case_matched = concat_ws("", transform(split(surrogate, ""), match_case))
    return (
        when(ignores_separators(kind), with_separators)
        .when(is_case_insensitive(kind), case_matched)
        .when(kind.isin(*NAME_KINDS) & (mention == upper(mention)), upper(surrogate))
        .otherwise(surrogate)
    )


def _random_index(size: Column | int, seed: Column, position: Column) -> Column:
    return pmod(xxhash64(seed, position), lit(size)).cast("int")


def _random_choice(choices: Sequence[str], seed: Column, position: Column) -> Column:
    return get(
        split(lit(" ".join(choices)), " "), _random_index(len(choices), seed, position)
    )


def _randomize_characters(
    identity: Column, seed: Column, extra_digits: Column
) -> Column:
    """Replace each letter and digit with a random one from the same alphabet. Hex values remain valid hex."""

    def replace_char(character: Column, index: Column, is_hex: Column) -> Column:
        hex_alphabet = when(
            is_hex, _detect_alphabet(character, _HEXADECIMAL_REPLACEMENTS)
        )
        choices = coalesce(
            hex_alphabet, _detect_alphabet(character, _REPLACEMENTS), character
        )
        return evaluate_once(
            choices,
            lambda alphabet: substring(
                alphabet, _random_index(length(alphabet), seed, index) + 1, 1
            ),
        )

    def replace_all(is_hex: Column) -> Column:
        characters = split(concat(identity, repeat(lit("0"), extra_digits)), "")
        return concat_ws(
            "",
            transform(
                characters, lambda char, index: replace_char(char, index, is_hex)
            ),
        )

    return evaluate_once(identity.rlike("^[0-9a-fA-F:]+$"), replace_all)


def _detect_alphabet(character: Column, ranges: dict[str, str]) -> Column:
    alphabets = {
        regex: "".join(map(chr, range(ord(first), ord(last) + 1)))
        for regex, (first, last) in ranges.items()
    }
    return coalesce(
        *(
            when(character.rlike(regex), alphabet)
            for regex, alphabet in alphabets.items()
        )
    )


def _generate_ipv4_address(identity: Column, seed: Column) -> Column:
    """Generate an IPv4 address with the same number of digits per octet as the original."""

    def generate_octet(original: Column, index: Column) -> Column:
        min_value, size = (
            element_at(lit(lookup), length(original))
            for lookup in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _random_index(size, seed, index)).cast("string")

    return concat_ws(".", transform(split(identity, r"\."), generate_octet))


def _generate_street_address(
    identity: Column, randomized: Column, seed: Column, attempt: Column
) -> Column:
    """Generate an address from a Latin-script surname, preserving the house number length and street type."""
    number = overlay(
        substring_index(randomized, " ", 1),
        _random_choice("123456789", seed, lit(-1)),
        1,
    )
    name = _generate_name(SCRIPT_LEXICONS[-1], lit(SURNAME), seed, attempt)
    return concat_ws(" ", number, name, substring_index(identity, " ", -1))


def _append_luhn_digit(digits: Column) -> Column:
    doubled = transform(
        split(reverse(digits), ""),
        lambda digit, index: digit.cast("int") * (2 - index % 2),
    )
    total = aggregate(
        doubled,
        lit(0),
        lambda acc, value: acc + when(value > 9, value - 9).otherwise(value),
    )
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    characters = split(concat(account, country, lit("00")), "")
    numbers = transform(characters, lambda char: conv(char, 36, 10))
    remainder = aggregate(
        numbers, lit(0), lambda acc, number: concat(acc, number).cast("int") % 97
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


def _name(kind: Column, identity: Column, seed: Column, attempt: Column) -> Column:
    """Generate a name in the script of ``identity``, falling back to the last lexicon if no script matches."""
    *scripts, fallback = SCRIPT_LEXICONS
    branches = (
        when(
            identity.rlike(rf"^\p{{Is{script.name}}}"),
            _generate_name(script, kind, seed, attempt),
        )
        for script in scripts
    )
    return coalesce(*branches, _generate_name(fallback, kind, seed, attempt))


def _generate_name(
    script: ScriptLexicon, kind: Column, seed: Column, attempt: Column
) -> Column:
    surnames = script.surnames.split()
    names_by_kind = {
        FEMALE: script.female.split(),
        MALE: script.male.split(),
        SURNAME: surnames,
    }
    names_by_kind[FEMALE_SURNAME] = [_feminize_surname(surname) for surname in surnames]
    lexicon_name = coalesce(
        *(
            when(kind == key, _random_choice(names, seed, lit(0)))
            for key, names in names_by_kind.items()
        )
    )
    syllables = [
        consonant + vowel for consonant in script.consonants for vowel in script.vowels
    ]
    stem = transform(
        sequence(lit(1), 2 + (attempt / 4).cast("int")),
        lambda position: _random_choice(syllables, seed, position),
    )
    ending = coalesce(
        *(when(kind == key, ending) for key, ending in script.endings.items())
    )
    return when(attempt < LISTED_NAME_ATTEMPTS, lexicon_name).otherwise(
        initcap(concat_ws("", stem, ending))
    )


def _feminize_surname(surname: str) -> str:
    for masculine, feminine in (("ов", "ова"), ("ος", "ου"), ("ς", "")):
        if surname.endswith(masculine):
            return surname.removesuffix(masculine) + feminine
    return surname
