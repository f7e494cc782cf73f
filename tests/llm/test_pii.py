"""All names, addresses, numbers and tokens in these tests are synthetic."""

import re
from ipaddress import ip_address

import pytest

from daybook.llm import queries
from daybook.llm.names import NAME_STYLES
from daybook.llm.pii import replace_personal_data
from tests.compare import query_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    with_doc_ids,
    generate_text,
)

PII_FORMATS = {
    "email": "jo.doe-7@mail3.example.com",
    "shouted email": "JO.DOE-7@MAIL3.EXAMPLE.COM",
    "colleague": "max@mail3.example.com",
    "cyrillic email": "почта@пример.рф",
    "phone": "+1 (202) 555-0143",
    "local phone": "202.555.0143",
    "foreign phone": "+44 20 7946 0958",
    "card": "4111111111111111",
    "spaced card": "4111 1111 1111 1111",
    "iban": "GB82 WEST 1234 5698 7654 32",
    "ipv6": "2001:db8::8a2e:370:7334",
    "full ipv6": "2001:0db8:85a3:0000:0000:8a2e:0370:7334",
    "ssn": "078-05-1120",
    "ip": "192.0.2.44",
}
PII_PHRASES = {
    "token": 'token = "0123456789abcdef0123456789abcdef"',
    "people": "Mary Quill met John Quill. Later Mary rang Dr. Vance, and QUILL left.",
    "same woman": "Mary Quill",
    "russians": "Ольга Петрова и Иван Петров",
    "greeks": "Ελένη Παπαδάκη και Νίκος Παπαδάκης",
    "in a row": "+1 (202) 555-0143 192.0.2.44 4111111111111111 max@mail3.example.com!!",
    "long": f"{generate_text(1, 50_000)} 192.0.2.44.",
}
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Apache License 2.0 of 2004-01-15, build 1.2.3.4.5, order 4111111111111112",
]


def pseudonymize_texts(spark, texts, key="one key", **options) -> list[str]:
    result_df = replace_personal_data(
        make_documents_df(spark, with_doc_ids(texts)), key, **options
    )
    return [row.text for row in result_df.orderBy("doc_id").collect()]


def layout(text: str) -> str:
    for pattern, placeholder in [
        (r"\d", "9"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
    ]:
        text = re.sub(pattern, placeholder, text)
    return text


def passes_luhn_check(number: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(number[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def get_name_style(given_name: str) -> tuple[str, str]:
    (style,) = (
        s
        for s in NAME_STYLES
        if given_name in s.given_names or given_name.endswith(s.given_ending)
    )
    return style.script, style.gender


@pytest.fixture(scope="module")
def new(spark):
    cases = PII_FORMATS | PII_PHRASES
    return dict(zip(cases, pseudonymize_texts(spark, list(cases.values()))))


@pytest.mark.parametrize("case", PII_FORMATS)
def test_surrogates_differ_and_preserve_format_case_and_script(new, case):
    assert new[case] != PII_FORMATS[case]
    assert layout(new[case]) == layout(PII_FORMATS[case])


def test_surrogates_are_valid_for_their_pii_type(new):
    assert new["card"].startswith("4") and passes_luhn_check(new["card"])
    assert [ip_address(new[case]).version for case in ("ip", "ipv6", "full ipv6")] == [
        4,
        6,
        6,
    ]
    rearranged_iban = (new["iban"][4:] + new["iban"][:4]).replace(" ", "")
    assert (
        new["iban"][:2] == "GB"
        and int("".join(str(int(c, 36)) for c in rearranged_iban)) % 97 == 1
    )
    assert new["phone"].startswith("+1 (") and new["foreign phone"].startswith("+44 ")
    assert (
        re.fullmatch('token = "[0-9a-f]{32}"', new["token"])
        and new["token"] != PII_PHRASES["token"]
    )


def test_same_entity_gets_same_surrogate_across_formats(new):
    assert new["shouted email"] == new["email"].upper()
    assert new["colleague"].split("@")[1] == new["email"].split("@")[1]
    assert re.sub(r"\D", "", new["phone"])[1:] == new["local phone"].replace(".", "")
    assert new["spaced card"].replace(" ", "") == new["card"]
    assert new["in a row"] == "{phone} {ip} {card} {colleague}!!".format(**new)
    assert new["long"] == f"{generate_text(1, 50_000)} {new['ip']}."


def test_names_preserve_gender_script_and_coreference(new):
    pattern = r"(\w+) (\w+) met (\w+) \2\. Later \1 rang Dr\. (\w+), and (\w+) left\."
    female_name, surname, male_name, doctor_surname, upper_surname = re.fullmatch(
        pattern, new["people"]
    ).groups()
    assert (
        len(
            {female_name, surname, male_name, doctor_surname}
            - {"Mary", "Quill", "John", "Vance"}
        )
        == 4
    )
    assert (
        upper_surname == surname.upper()
        and new["same woman"] == f"{female_name} {surname}"
    )
    assert (get_name_style(female_name), get_name_style(male_name)) == (
        ("Latin", "female"),
        ("Latin", "male"),
    )

    for case, script, endings in [
        ("russians", "Cyrillic", "ав"),
        ("greeks", "Greek", "υς"),
    ]:
        female_name, female_surname, _, male_name, male_surname = new[case].split()
        assert (get_name_style(female_name), get_name_style(male_name)) == (
            (script, "female"),
            (script, "male"),
        )
        assert female_surname[-1] + male_surname[-1] == endings
        assert not {female_name, female_surname, male_name, male_surname} & set(
            PII_PHRASES[case].split()
        )


def test_surrogates_are_deterministic_per_key(spark, new):
    assert pseudonymize_texts(spark, [PII_FORMATS["email"]]) == [new["email"]]
    assert pseudonymize_texts(spark, [PII_FORMATS["email"]], key="another key") != [
        new["email"]
    ]


def test_colliding_surrogates_are_regenerated(spark, many_partitions):
    dense_ips = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 5)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    surrogates = pseudonymize_texts(spark, dense_ips * 2)
    assert surrogates[: len(dense_ips)] == surrogates[len(dense_ips) :]
    assert len(set(surrogates) - set(dense_ips)) == len(dense_ips)
    with pytest.raises(ValueError, match="no free surrogate"):
        pseudonymize_texts(spark, dense_ips, max_attempts=1)


def test_handles_edge_case_rows(spark, new):
    pii_rows = [
        (None, PII_FORMATS["ip"]),
        (None, PII_FORMATS["ssn"]),
        *[(0, PII_FORMATS["ip"])] * 2,
    ]
    docs_df = make_documents_df(spark, with_doc_ids(NON_PII_TEXTS) + pii_rows)
    actual = replace_personal_data(docs_df, "one key").collect()
    assert_extra_columns_preserved(actual)
    assert sorted(row[:2] for row in actual if not row.n_replaced) == with_doc_ids(
        NON_PII_TEXTS
    )
    assert sorted(r.text for r in actual if r.n_replaced) == sorted(
        [new["ip"]] * 3 + [new["ssn"]]
    )
    assert pseudonymize_texts(spark, []) == []


def test_query_replaces_only_pii_and_uses_no_python_udfs(spark, medium_data):
    pii_pattern = re.compile(
        r"\S+@[\w.]+\w|\+1 \(\d+\) [\d-]+|\b\d{16}\b|(?:\d+\.){3}\d+|\w{40}(?=\")"
    )
    original_texts = dict(query_rows("SELECT doc_id, text FROM documents", medium_data))
    result_df = queries.surrogate_texts(spark, medium_data)
    for doc_id, text, n_replaced in result_df.collect():
        candidates = pii_pattern.findall(original_texts[doc_id])
        false_positives = [
            value
            for value in candidates
            if value.isdigit() and not passes_luhn_check(value)
        ]
        assert [value for value in candidates if value in text] == false_positives
        assert n_replaced == len(candidates) - len(false_positives)
        assert pii_pattern.split(text) == pii_pattern.split(original_texts[doc_id])
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
