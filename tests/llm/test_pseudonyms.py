import ipaddress
import re
from datetime import datetime

from pyspark.sql.functions import array, col, floor, lit

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tickframe.llm import queries
from tickframe.llm.corpus import read_table
from tickframe.llm.feistel import permuted, symbol
from tickframe.llm.pseudonyms import pseudonymize, pseudonymize_text

# The key and all PII in this file are synthetic test data.
KEY = "made-up key"
PII_VALUES = {
    "email": ["JØ.Doé-7@mail.example.com", "jø.doé-7@mail.example.com"],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    "date": [
        "2024-02-29",
        "2024/02/29",
        "02/29/2024",
        "29.02.2024",
        "29-02-2024",
        "29 Feb 2024",
        "29-Feb-2024",
    ],
    "ssn": ["899-45-6789"],
    "ip": ["192.0.2.77"],
    "phone": ["+1 (202) 555-0147", "202-555-0147", "+12025550147", "+44 20 2555 0147"],
}
NON_PII_TEXT = "4111111111111112 2023-02-29 1850-01-01 666-45-6789 300.1.2.3 1.2.3.4.5 GB83WEST12345698765432 a@b 4.0 x2024-01-02"


def rewritten(spark, texts, key=KEY, inverse=False):
    rows = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", pseudonymize_text("text", key, inverse))
        .collect()
    )
    return [result for _, result in sorted(rows)]


def shape(text):
    return re.sub("[A-ZÀ-Þ]", "A", re.sub("[a-zà-þ]", "a", re.sub(r"\d", "9", text)))


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


def test_pseudonyms_are_valid_consistent_and_reversible(spark):
    texts = [f"é ({'; '.join(values)})." for values in PII_VALUES.values()]
    results = rewritten(spark, texts)
    pseudonyms = {
        kind: result.text[3:-2].split("; ")
        for kind, result in zip(PII_VALUES, results, strict=True)
    }

    assert [result.kinds for result in results] == [
        [kind] * len(values) for kind, values in PII_VALUES.items()
    ]
    assert [shape(result.text) for result in results] == list(map(shape, texts))
    assert all(
        set(pseudonyms[kind]).isdisjoint(values) for kind, values in PII_VALUES.items()
    )

    (email,) = {value.lower() for value in pseudonyms["email"]}
    (iban,) = {value.replace(" ", "") for value in pseudonyms["iban"]}
    (card,) = set(map(digits, pseudonyms["card"]))
    assert email.endswith("@mail.example.com") and ipaddress.ip_address(
        pseudonyms["ip"][0]
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert passes_luhn(card)
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%d-%m-%Y",
        "%d %b %Y",
        "%d-%b-%Y",
    ]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1
    assert len({digits(value)[-10:] for value in pseudonyms["phone"]}) == 1

    assert [
        result.text
        for result in rewritten(
            spark, [result.text for result in results], inverse=True
        )
    ] == texts
    assert {
        result.text for result in rewritten(spark, texts, "another key")
    }.isdisjoint(result.text for result in results)


def test_feistel_network_is_a_permutation(spark):
    id_col = col("id")
    symbols = array(
        symbol(id_col % 7 + 3, 3, 7),
        symbol(floor(id_col / 7) % 10, 0, 10),
        symbol(floor(id_col / 70), 0, 9),
    )
    ciphertexts = [
        tuple(values)
        for (values,) in spark.range(630).select(permuted(symbols, lit(KEY))).collect()
    ]
    plaintexts = [(n % 7 + 3, n // 7 % 10, n // 70) for n in range(630)]
    assert (
        sorted(ciphertexts) == sorted(plaintexts)
        and sum(map(tuple.__eq__, ciphertexts, plaintexts)) < 10
    )


def test_non_pii_text_and_edge_case_rows_are_unchanged(spark):
    docs = documents(
        spark,
        [(1, NON_PII_TEXT), (2, "1" * 100_000), (3, "a." * 50_000), *EDGE_CASE_ROWS],
    )
    assert sorted(pseudonymize(docs, KEY).collect(), key=str) == sorted(
        docs.collect(), key=str
    )
    assert pseudonymize(documents(spark, []), KEY).isEmpty()


def test_sample_data_is_pseudonymized_without_python_udfs_or_shuffle(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    original_texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    result = queries.pii_pseudonyms(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
    for doc_id, text, n_replaced in result.collect():
        candidates = pii_pattern.findall(original_texts[doc_id])
        invalid_cards = [
            value for value in candidates if value.isdigit() and not passes_luhn(value)
        ]
        assert n_replaced == len(candidates) - len(invalid_cards)
        assert [value for value in candidates if value in text] == invalid_cards
        assert pii_pattern.sub("", text) == pii_pattern.sub("", original_texts[doc_id])
