"""Regular expressions and name lexicons for detecting PII, with helpers to parse and normalize mentions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat_ws,
    flatten,
    format_string,
    get,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from tillhouse.llm.tables import evaluate_once


class EntityType(NamedTuple):
    """Patterns for one PII type: a ``prefix`` to preserve, followed by the ``value`` to replace.

    If ``grouped`` is set, whitespace and punctuation are ignored when comparing values. If ``caseless`` is set,
    the comparison is case-insensitive.
    """

    name: str
    prefix: str
    value: str
    grouped: bool = False
    caseless: bool = False


class ScriptLexicon(NamedTuple):
    """Common names in a writing system, plus the letters and suffixes used to generate synthetic names."""

    name: str
    female: str
    male: str
    surnames: str
    consonants: str
    vowels: str
    endings: dict[str, str]


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = "[0-9a-fA-F]{1,4}"
_IPV6 = f"(?:{_HEX_GROUP}:){{7}}{_HEX_GROUP}|(?:{_HEX_GROUP}:){{2,6}}(?::{_HEX_GROUP}){{1,5}}"
_EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)
_SECRET_ASSIGNMENT = (
    r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}"""
    r"""(?:= {0,3}+["']?+|: {0,3}+(?:["']|(?=[^\s"']{0,64}\d)))"""
)
_STREET_TYPE = "Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd"
# A number that looks like a year is treated as a house number only after "at".
_HOUSE_NUMBER_PREFIX = r"at |(?!(?:18|19|20)\d\d )"

ENTITY_TYPES = (
    EntityType("secret", _SECRET_ASSIGNMENT, r"""[^\s"']{5,}[\p{L}\p{N}]"""),
    EntityType(
        "private_key",
        r"BEGIN [A-Z ]{0,16}PRIVATE KEY-----\s{1,80}+",
        r"[\p{Alnum}+/\s]{39,}\p{Alnum}",
    ),
    EntityType("web_token", "eyJ", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    EntityType("email", "", _EMAIL, caseless=True),
    EntityType(
        "access_key",
        "AKIA|ASIA|gh[pousr]_|xox[abp]-|sk[-_](?:live_|test_)?",
        r"\p{Alnum}[\w-]{14,}\p{Alnum}",
    ),
    EntityType(
        "iban",
        "",
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        grouped=True,
    ),
    EntityType(
        "card",
        "",
        r"\d{16}|[2-6]\d{3}(?:[ -]\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}",
        grouped=True,
    ),
    EntityType("ssn", "", r"\d{3}-\d{2}-\d{4}", grouped=True),
    EntityType("ipv4", r"(?<!\d\.)", rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityType("ipv6", "", _IPV6, caseless=True),
    EntityType("mac", "", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}", caseless=True),
    EntityType(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?",
        r"(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}",
        grouped=True,
    ),
    EntityType("phone", r"\+\d{1,3}[ .-]|\+\d", r"\d(?:[ .-]?\d){6,11}", grouped=True),
    EntityType(
        "street",
        _HOUSE_NUMBER_PREFIX,
        rf"[1-9]\d{{0,4}} (?:[A-Z]\p{{Ll}}{{1,30}} ){{1,3}}(?:{_STREET_TYPE})",
    ),
)

FEMALE, MALE, SURNAME, FEMALE_SURNAME = NAME_KINDS = (
    "female_name",
    "male_name",
    "surname",
    "female_surname",
)

# Given names are used for detection, and all three lists supply surrogates. Surnames are in their masculine form.
SCRIPT_LEXICONS = (
    ScriptLexicon(
        "Cyrillic",
        "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
        "Волков Иванов Кузнецов Морозов Новиков Петров Попов Смирнов Соколов",
        "бвгдзклмнпрст",
        "аеиоу",
        {FEMALE: "на", MALE: "н", SURNAME: "нов", FEMALE_SURNAME: "нова"},
    ),
    ScriptLexicon(
        "Greek",
        "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
        "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος",
        "Βλάχος Καραγιάννης Μακρής Παπαδάκης Παπαδόπουλος",
        "βγδκλμνπρτ",
        "αειο",
        {FEMALE: "νη", MALE: "νος", SURNAME: "δης", FEMALE_SURNAME: "δη"},
    ),
    ScriptLexicon(
        "Latin",
        """Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Hannah Isabel Jane Jennifer Julia Laura Linda
        Lucía Maria María Marie Mary Olivia Patricia Sarah Sophie Susan Ursula""",
        """Andreas Antonio Carlos Charles Daniel David François Hans James Javier John José Joseph Juan Klaus Louis
        Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William""",
        """Becker Bernard Brown Davis Dubois Fischer García Johnson Jones López Martínez Miller Moreau Müller Schmidt
        Smith Taylor Weber Williams Wilson""",
        "bdfgklmnprstv",
        "aeiou",
        {FEMALE: "na", MALE: "ro", SURNAME: "son", FEMALE_SURNAME: "son"},
    ),
)

_FEMALE_TITLE = r"(?:Mrs|Ms|Miss|Frau|Mme|Sra)\.? "
_MALE_TITLE = r"(?:Mr|Herr|Sr)\.? "
_TITLE = rf"{_FEMALE_TITLE}|{_MALE_TITLE}|(?:Dr|Prof)\.? "
_FEMALE_NAMES = [name for script in SCRIPT_LEXICONS for name in script.female.split()]
_MALE_NAMES = [name for script in SCRIPT_LEXICONS for name in script.male.split()]
_FEMININE_ENDING = "(?:[оеё]ва|ина|ская|ου|[ηήαά])$"
_NAME = f"(?!{_TITLE})" + r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_PARTICLE = "bin|da|de|del|den|der|di|du|la|le|van|von"
# Optional middle names, initials and particles before the final surname. Initials and particles are not replaced.
_SURNAME_PREFIX = (
    rf"(?:{_NAME} ){{0,2}}(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{_PARTICLE}) ){{0,2}}"
)
_START = r"(?<![\p{Ll}\p{Lu}\p{N}])"
_END = r"(?![\p{Ll}\p{Lu}\p{N}])"
_GIVEN_NAME = "|".join(_FEMALE_NAMES + _MALE_NAMES)
_PERSON = rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLE})(?:{_NAME} )?|(?:{_GIVEN_NAME}) ){_SURNAME_PREFIX}{_NAME}{_END}"
_STRUCTURED_PII = "|".join(
    f"(?:{entity_type.prefix})(?:{entity_type.value})" for entity_type in ENTITY_TYPES
)


def may_contain_pii(text: Column) -> Column:
    """Check whether a text may contain PII. A cheap prefilter runs first, as each structured type needs a marker."""
    has_structured_pii = text.rlike("[0-9@=:_]|A[KS]IA|eyJ|[kabpY]-") & text.rlike(
        f"{_START}(?:{_STRUCTURED_PII}){_END}"
    )
    return coalesce(has_structured_pii | text.rlike(_PERSON), lit(False))


def extract_person_names(text: Column) -> Column:
    """Extract the parts (``name``, ``kind``) of person names that follow a title or start with a known given name.

    Each part is returned in both its original case and uppercase.
    """

    def extract_name_parts(full_name: Column) -> Column:
        return evaluate_once(
            regexp_extract_all(full_name, lit(_NAME), 0),
            lambda words: _classify_name_parts(full_name, words),
        )

    full_names = array_distinct(regexp_extract_all(text, lit(_PERSON), 0))
    return array_distinct(flatten(transform(full_names, extract_name_parts)))


def build_mention_pattern(name_parts: Column) -> Column:
    """Build a per-document regex that matches all structured PII types and any of the document's name parts."""
    longer_names_first = sort_array(name_parts["name"], asc=False)
    return format_string(
        f"{_START}(?:%s){_END}",
        concat_ws("|", lit(_STRUCTURED_PII), longer_names_first),
    )


def parse_mention(mention: Column, name_parts: Column) -> Column:
    """Return a struct with the mention's ``kind`` and ``prefix``."""
    structured_matches = (
        when(
            mention.rlike(
                pattern := f"^({entity_type.prefix})(?:{entity_type.value})$"
            ),
            struct(
                lit(entity_type.name).alias("kind"),
                regexp_extract(mention, pattern, 1).alias("prefix"),
            ),
        )
        for entity_type in ENTITY_TYPES
    )
    name_part = get(
        name_parts, array_position(name_parts["name"], mention).cast("int") - 1
    )
    name_match = struct(
        coalesce(name_part["kind"], lit("other")).alias("kind"), lit("").alias("prefix")
    )
    return coalesce(*structured_matches, name_match)


def ignores_separators(kind: Column) -> Column:
    """Check whether separators are ignored when comparing values of this entity type."""
    return kind.isin(
        [entity_type.name for entity_type in ENTITY_TYPES if entity_type.grouped]
    )


def is_case_insensitive(kind: Column) -> Column:
    """Check whether values of this entity type are compared case-insensitively."""
    return kind.isin(
        [entity_type.name for entity_type in ENTITY_TYPES if entity_type.caseless]
    )


def normalize_entity(kind: Column, value: Column) -> Column:
    """Normalize a value to the canonical form shared by all mentions of the entity."""
    return (
        when(ignores_separators(kind), regexp_replace(value, "[^0-9A-Z]", ""))
        .when(is_case_insensitive(kind), lower(value))
        .when(kind.isin(*NAME_KINDS), initcap(value))
        .otherwise(value)
    )


def _classify_name_parts(full_name: Column, words: Column) -> Column:
    """Classify each word of a name as a given name or a surname.

    A word before the last is a given name if it comes first or is in a lexicon; all others are surnames. A given
    name's gender is inferred from the lexicons, then the title, then its suffix. A match that only repeats one
    word is discarded.
    """
    last_index = size(words) - 1

    def build_case_variants(word: Column, index: Column) -> Column:
        is_likely_female = full_name.rlike(f"^{_FEMALE_TITLE}") | word.endswith(
            "a"
        ) & ~full_name.rlike(f"^{_MALE_TITLE}")
        given_name_kind = (
            when(word.isin(_FEMALE_NAMES), FEMALE)
            .when(word.isin(_MALE_NAMES), MALE)
            .when(index == 0, when(is_likely_female, FEMALE).otherwise(MALE))
        )
        surname_kind = when(word.rlike(_FEMININE_ENDING), FEMALE_SURNAME).otherwise(
            SURNAME
        )
        kind = coalesce(when(index < last_index, given_name_kind), surname_kind).alias(
            "kind"
        )
        return array(
            struct(word.alias("name"), kind), struct(upper(word).alias("name"), kind)
        )

    is_name = (last_index == 0) | (size(array_distinct(words)) > 1)
    return flatten(transform(F.filter(words, lambda _: is_name), build_case_variants))
