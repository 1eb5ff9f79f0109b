"""Tests that PII surrogates preserve type, format and coreference. All names, numbers and credentials are synthetic."""

import datetime as dt
import ipaddress
import re

import pytest

from parcelcast.llm.entities import (
    strip_separators,
    find_entities,
    iban_checksum,
    luhn_checksum,
)
from parcelcast.llm.person_names import FEMALE, GIVEN_NAMES, MALE
from parcelcast.llm.pii import (
    SECRET_CONFIG_KEY,
    pseudonymise,
    replace_personal_data,
    get_session_secret,
    pseudonymise_text,
)
from parcelcast.llm.surrogates import KeyedSampler
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_text
from tests.support import assert_same_rows

PII_EXAMPLES = {
    "lo.54@mail6.example.com": "email",
    "+1 (476) 555-6291": "phone",
    "476.555.6291": "phone",
    "+49 30 1234567": "phone",
    "01 23 45 67 89": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "4111 1111 1111 1111": "card",
    "7086638319846192": "card",
    "378282246310005": "card",
    "078-05-1120": "ssn",
    "DE89 3704 0044 0532 0130 00": "iban",
}


def get_surrogates(text, secret="test"):
    replaced, spans = pseudonymise_text(text, KeyedSampler(secret))
    return [replaced[start:end] for _, start, end in spans]


def get_format_mask(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


@pytest.mark.parametrize("value, kind", PII_EXAMPLES.items())
def test_surrogate_changes_value_but_preserves_type_and_format(value, kind):
    (surrogate,) = get_surrogates(f"See {value}.")
    assert surrogate != value and get_format_mask(surrogate) == get_format_mask(value)
    assert [entity.kind for entity in find_entities(surrogate)] == [kind]
    assert (
        get_surrogates(f"elsewhere ({value})###")
        == [surrogate]
        != get_surrogates(value, secret="other")
    )


def test_detects_adjacent_entities_separately():
    assert [
        entity.kind
        for entity in find_entities(
            " ".join(list(PII_EXAMPLES)[:3] + list(PII_EXAMPLES)[5:])
        )
    ] == [kind for i, kind in enumerate(PII_EXAMPLES.values()) if i not in (3, 4)]


def test_checksums_and_ip_addresses_stay_valid():
    card, iban, address = get_surrogates(
        "4111-1111-1111-1111, DE89370400440532013000, 203.0.113.255"
    )
    assert (
        luhn_checksum(strip_separators(card)) == 0
        and iban_checksum(iban) == 1
        and ipaddress.ip_address(address)
    )


def test_mentions_of_same_value_share_a_surrogate():
    text = "Mary Shelby met John Doe. Mrs. Shelby (SHELBY) wrote from mary.shelby@example.org; Mary left."
    (
        given,
        surname,
        other_given,
        other_surname,
        titled_surname,
        upper_surname,
        email,
        standalone_given,
    ) = get_surrogates(text)
    assert (
        given in GIVEN_NAMES["LATIN", FEMALE]
        and other_given in GIVEN_NAMES["LATIN", MALE]
    )
    assert (titled_surname, upper_surname, standalone_given) == (
        surname,
        surname.upper(),
        given,
    ) and surname != other_surname
    assert email.startswith(f"{given}.{surname}@".lower()) and email.endswith(".org")
    long_form, short_form = get_surrogates("+1 (476) 555-6291 or 476-555-6291")
    assert long_form.startswith("+1 (") and strip_separators(long_form)[
        1:
    ] == strip_separators(short_form)


def test_preserves_script_and_gender():
    given, surname, greek_given, greek_surname, email = get_surrogates(
        "Ольга Петрова, Νικόλαος Παππάς, почта@example.org"
    )
    assert given in GIVEN_NAMES["CYRILLIC", FEMALE] and re.fullmatch(
        "[А-Я][а-я]+а", surname
    )
    assert greek_given in GIVEN_NAMES["GREEK", MALE] and greek_surname.endswith("ς")
    assert re.fullmatch("[Ѐ-ѿ]{5}@[a-z]{7}.org", email)


def test_avoids_collisions_when_surrogate_pool_is_small():
    names = GIVEN_NAMES["LATIN", FEMALE]
    given_names = get_surrogates(", ".join(f"{name} Doe" for name in names))[::2]
    assert len(set(given_names)) == len(names) and not set(given_names) & set(names)
    addresses = [".".join(f"{number:04d}") for number in range(3_000)]
    surrogates = get_surrogates(" ".join(addresses))
    assert len(set(surrogates)) == 3_000 and not set(surrogates) & set(addresses)
    assert len({get_surrogates(address)[0] for address in addresses}) == 3_000


@pytest.mark.parametrize(
    "lead",
    [
        "My name is ",
        "Kind regards,\n",
        "Me llamo ",
        "From tokonkwo7@example.org: Write ",
    ],
)
def test_detects_unlisted_names_from_context(spark, lead):
    text = f"{lead}Thandiwe Okonkwo. Ask for OKONKWO."
    *_, given, surname, upper_surname = get_surrogates(text)
    assert given.istitle() and upper_surname == surname.upper()
    (row,) = replace_personal_data(
        make_documents_df(spark, [(1, text)]), "test"
    ).collect()
    assert (
        row.text.endswith(f"{given} {surname}. Ask for {upper_surname}.")
        and "okonkwo" not in row.text.lower()
    )


@pytest.mark.parametrize("form", ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"])
def test_dates_of_birth_stay_valid_and_distinct(form):
    dates = [
        (dt.date(1980, 1, 1) + dt.timedelta(days)).strftime(form)
        for days in range(1_500)
    ]
    surrogates = get_surrogates(", ".join(f"born on {date}" for date in dates))
    assert len(
        {dt.datetime.strptime(date, form) for date in surrogates}
    ) == 1_500 and not set(surrogates) & set(dates)


def test_addresses_on_same_street_share_a_surrogate_street():
    address, other_address = get_surrogates(
        "From 221 Old Quarry Road to 9 Old Quarry Road."
    )
    assert (
        re.fullmatch("[1-9]{3}( [A-Z][a-z]+){2}", address) and "Quarry" not in address
    )
    assert address.split()[1:] == other_address.split()[1:]


def get_corpus_surrogates(spark, texts):
    rows = replace_personal_data(
        make_documents_df(spark, enumerate(texts)), "test"
    ).collect()
    return [
        [row.text[start:end] for _, start, end in row.entities] for row in sorted(rows)
    ]


def test_avoids_surrogate_collisions_across_documents(spark):
    names = GIVEN_NAMES["LATIN", FEMALE]
    dates = [str(dt.date(1980, 1, 1) + dt.timedelta(days)) for days in range(300)]
    words = sorted(set(make_text(1, 2_000).title().split()))
    texts = [*(f"{name} Doe" for name in names), *(f"born on {date}" for date in dates)]
    texts += [
        template.format(word) for template in ("Mr. {}", "7 {} Road") for word in words
    ]
    surrogates = [
        doc_surrogates[0].split()[-1]
        for doc_surrogates in get_corpus_surrogates(spark, texts)
    ]
    assert len(set(surrogates)) == len(texts) and not set(surrogates) & {
        *names,
        *dates,
        *words,
    }


def test_name_surrogates_are_consistent_across_documents(spark):
    initial_surrogate = get_surrogates("Mary Doe")[0]
    texts = [
        "Mary Doe",
        f"Mary Doe met {initial_surrogate} Roe",
        "Mrs. Thandiwe Okonkwo",
        "My name is Thandiwe Okonkwo",
    ]
    standalone, with_collision, titled, untitled = get_corpus_surrogates(spark, texts)
    assert (
        standalone == with_collision[:2]
        and titled == untitled
        and titled[0] in GIVEN_NAMES["LATIN", FEMALE]
    )
    assert (
        get_corpus_surrogates(spark, texts[::-1] * 2)
        == [untitled, titled, with_collision, standalone] * 2
    )


def test_addresses_stay_distinct_and_share_a_street_across_documents(spark):
    addresses = [
        address
        for (address,) in get_corpus_surrogates(
            spark, [f"{number} Old Quarry Road" for number in range(1, 200)]
        )
    ]
    assert (
        len(set(addresses)) == 199
        and len({address.partition(" ")[2] for address in addresses}) == 1
    )


def test_credential_surrogates_preserve_character_set():
    (token,) = get_surrogates('token = "0123456789abcdef0123456789abcdef"')
    assert re.fullmatch("([0-9]{10}[a-f]{6}){2}", token) and "0123456789" not in token


def test_no_false_positives_in_text_without_pii():
    text = """Apache License, Version 2.0. On 2016-09-15 at 12:30:45, 1,234,567 of 1700000000000 rows; v1.2.3.4.5
        and 300.1.1.1, std::vector, a @ b. The secret: nobody knows. New York, Mary had a lamb."""
    assert find_entities(text) == []


def test_handles_edge_case_rows(spark, set_conf):
    long_texts = ["1" * 30_000, "a." * 30_000 + "@", make_text(1, 200_000)]
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, "one"),
        (3, "one"),
    ]
    docs = make_documents_df(
        spark, [*clean_rows, (99, "Ask Dr. Abercrombie-Smythe")], "entities", "row"
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    set_conf(SECRET_CONFIG_KEY, "test")
    result = pseudonymise(docs, get_session_secret(spark))

    expected = [
        *clean_rows,
        (99, f"Ask Dr. {get_surrogates('Dr. Abercrombie-Smythe')[0]}"),
    ]
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.filter("n_chars <=> length(text) AND entities = row").select(
            "doc_id", "text"
        ),
        expected,
    )
    assert replace_personal_data(docs, "test").filter(
        "size(entities) > 0"
    ).first().entities[0][:2] == ("surname", 8)
    assert pseudonymise(make_documents_df(spark, []), "test").collect() == []
