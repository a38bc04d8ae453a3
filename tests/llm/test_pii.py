"""Tests for PII pseudonymisation. All names, numbers, addresses and credentials here are synthetic."""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.pii import replace_personal_data
from tillhouse.llm.pii_entities import SCRIPT_LEXICONS
from tillhouse.llm.surrogates import hmac_sha256
from tillhouse.llm.tables import read_table

# Each case is (prefix, PII value, entity kind).
STRUCTURED_PII_CASES = [
    ("write to ", "Ada.L9@mail3.example.com", "email"),
    ("", "пётр@пример.рф", "email"),
    ("call +1 ", "(202) 555-0143", "phone"),
    ("+44 ", "20 7946 0958", "phone"),
    ("", "4111 1111 1111 1111", "card"),
    ("", "DE89 3704 0044 0532 0130 00", "iban"),
    ("", "078-05-1120", "ssn"),
    ("from ", "203.0.113.77", "ipv4"),
    ("", "2001:db8::8a2e:370:7334", "ipv6"),
    ("", "00:00:5E:00:53:af", "mac"),
    ('TOKEN = "', "9233a8ecf7c5b09fe5949719", "secret"),
    ("db_password=", "Hunter2-again", "secret"),
    ("api_key: ", "k3Y" * 20_000, "secret"),
    ("AKIA", "EXAMPLE0EXAMPLE0", "access_key"),
    (
        "-----BEGIN TEST PRIVATE KEY-----\n",
        "\n".join(["Made+Up/4Test" * 4] * 3),
        "private_key",
    ),
    ("Bearer eyJ", "madeUpHeader.madeUpClaims.madeUpSignature", "web_token"),
]
PII_FREE_TEXTS = [
    None,
    "",
    "Version 1.2.3.4.5 of 2024-01-31 costs 1,299.00 at 12:30:45; the secret: patience.",
    "Mary Mary",
]
PII_FREE_TEXTS += ["After the 1929 Wall Street crash, 3 Old Stories sold well."]
TEXTS = {
    **{
        value: f"\U0001f950 {prefix}{value}, and so on"
        for prefix, value, _ in STRUCTURED_PII_CASES
    },
    "respelled": "ADA.L9@MAIL3.EXAMPLE.COM 202-555-0143 4111111111111111",
    "people": "Mary Okafor met Mr. Tendai Okafor. Okafor thanked Mary, not Maryland.",
    "full names": "Mary J. Okafor, Prof. Dr. K.L. Okafor, Peter van der Berg, Mary Jane Ruiz Soto; MARY OKAFOR",
    "titled": "Mr. Luca Okafor and Ms. Noor Okafor Dr. Amara Okafor",
    "scripts": "Ольга Зайцева и Иван Зайцев; Νίκος Αλεξίδης",
    "streets": "From 221 Old Mill Road to 7 Elm St. and back to 221 Old Mill Road, or meet at 1999 Oak Avenue.",
    "long": f"{generate_text(1, 80_000)} 203.0.113.77",
    **{f"clean {n}": text for n, text in enumerate(PII_FREE_TEXTS)},
}


def get_surrogates(row):
    return [row.text[entity.start : entity.end] for entity in row.entities]


def shape(text):
    for pattern, placeholder in (
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-яё]", "я"),
        (r"\d", "0"),
    ):
        text = re.sub(pattern, placeholder, text)
    return text


@pytest.fixture(scope="module")
def replaced(spark):
    rows = replace_personal_data(
        with_conflicting_columns(create_df(spark, enumerate(TEXTS.values()))),
        "first key",
    ).collect()
    assert len(rows) == len(TEXTS)
    return {list(TEXTS)[row.doc_id]: row for row in rows}


@pytest.mark.parametrize(
    ("value", "kind"),
    [case[1:] for case in STRUCTURED_PII_CASES],
    ids=lambda text: text[:12],
)
def test_replaces_only_pii_value_and_preserves_format(replaced, value, kind):
    row = replaced[value]
    (surrogate,) = get_surrogates(row)
    assert (row.entities[0].kind, row.text) == (
        kind,
        TEXTS[value].replace(value, surrogate),
    )
    assert surrogate != value and shape(surrogate) == shape(value)


def test_card_iban_and_ip_surrogates_are_valid(replaced):
    surrogates = {
        kind: get_surrogates(replaced[value])[0].replace(" ", "")
        for _, value, kind in STRUCTURED_PII_CASES
    }
    assert (
        sum(
            sum(divmod(int(digit) * (1 + n % 2), 10))
            for n, digit in enumerate(surrogates["card"][::-1])
        )
        % 10
        == 0
    )
    assert (
        int(
            "".join(
                str(int(char, 36))
                for char in surrogates["iban"][4:] + surrogates["iban"][:4]
            )
        )
        % 97
        == 1
    )
    assert (
        ipaddress.ip_address(surrogates["ipv4"]).version,
        ipaddress.ip_address(surrogates["ipv6"]).version,
    ) == (4, 6)


def test_surrogates_are_consistent_across_formats_and_documents(replaced):
    email, phone, card = (
        get_surrogates(replaced[STRUCTURED_PII_CASES[n][1]])[0] for n in (0, 2, 4)
    )
    assert get_surrogates(replaced["respelled"]) == [
        email.upper(),
        phone[1:].replace(") ", "-"),
        card.replace(" ", ""),
    ]
    assert get_surrogates(replaced["long"]) == get_surrogates(replaced["203.0.113.77"])


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    cyrillic, _, latin = SCRIPT_LEXICONS
    female_name, surname, male_name = get_surrogates(replaced["people"])[:3]
    expected = f"{female_name} {surname} met Mr. {male_name} {surname}. {surname} thanked {female_name}, not Maryland."
    assert replaced["people"].text == expected
    assert female_name in set(latin.female.split()) - {"Mary"}
    assert male_name in latin.male.split() and surname in latin.surnames.split()
    female_name, female_surname, male_name, male_surname, *greek_names = get_surrogates(
        replaced["scripts"]
    )
    assert female_name in cyrillic.female.split() and male_name in cyrillic.male.split()
    assert (
        female_surname.endswith("ова")
        and male_surname.endswith("ов")
        and re.fullmatch("[Ά-ώ]+ς [Ά-ώ]+ς", " ".join(greek_names))
    )


def test_replaces_names_with_initials_particles_middle_names_or_uppercase(replaced):
    given_name, surname = get_surrogates(replaced["people"])[:2]
    expected = (
        rf"{given_name} J\. {surname}, Prof\. Dr\. K\.L\. {surname}, \w+ van der \w+, {given_name} \w+ \w+ \w+; "
        f"{given_name.upper()} {surname.upper()}"
    )
    assert re.fullmatch(expected, replaced["full names"].text)
    assert not re.search(
        "(?i)Mary|Okafor|Peter|Berg|Jane|Ruiz|Soto", replaced["full names"].text
    )


def test_title_overrides_suffix_for_gender_of_unknown_name(replaced):
    kinds = [entity.kind for entity in replaced["titled"].entities]
    assert kinds == [
        "male_name",
        "surname",
        "female_name",
        "surname",
        "female_name",
        "surname",
    ]


def test_address_surrogates_preserve_street_type_and_number_length(replaced):
    expected = r"From ([1-9]\d\d \w+ Road) to [1-9] \w+ St\. and back to \1, or meet at [1-9]\d{3} \w+ Avenue\."
    assert re.fullmatch(expected, replaced["streets"].text)
    assert not re.search("Mill |Elm|Oak", replaced["streets"].text)


def test_texts_without_pii_are_unchanged(replaced):
    assert [replaced[f"clean {n}"][1:] for n in range(len(PII_FREE_TEXTS))] == [
        (text, []) for text in PII_FREE_TEXTS
    ]


def test_surrogates_avoid_collisions_and_depend_on_key(shuffling_spark, replaced):
    # Make collisions likely: the text uses every listed Latin female name and nearly a third of the IPs in this format.
    addresses = [
        ".".join(str(number)) for number in range(1111, 4000) if "0" not in str(number)
    ]
    names = [
        part
        for given_name in SCRIPT_LEXICONS[-1].female.split()
        for part in (given_name, "Smith")
    ]
    originals = ["203.0.113.77", *addresses, *names]
    docs_df = create_df(shuffling_spark, [(None, " ".join(originals))] * 2)
    first, second = replace_personal_data(docs_df, "second key").collect()
    surrogates = get_surrogates(first)
    assert (
        first == second
        and surrogates == first.text.split()
        and surrogates[:1] != get_surrogates(replaced["203.0.113.77"])
    )
    assert len(set(zip(originals, surrogates))) == len(set(surrogates)) == len(
        set(originals)
    ) and set(surrogates).isdisjoint(originals)


@pytest.mark.parametrize("key", ["short", "long" * 30])
def test_hmac_sha256_matches_standard_library(spark, key):
    expected = hmac.new(key.encode(), "é".encode(), hashlib.sha256).hexdigest()
    assert spark.range(1).select(hmac_sha256(key, lit("é"))).first() == (expected,)


def test_pseudonymised_documents_query_replaces_only_pii(spark, corpus_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.\w+|\d{16}|\(\d{3}\) 555-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-fA-F]{40}"
    )
    originals = dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    for row in queries.pseudonymised_documents(spark, corpus_dir).collect():
        original = originals.pop(row.doc_id)
        pii_values = pii_pattern.findall(original)
        assert row.n_entities == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert len(row.text) == len(original) and (pii_values or row.text == original)
    assert not originals
