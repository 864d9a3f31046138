"""Every credential here is made up for the test."""

import base64
import hashlib
import random
import re
import uuid
from string import ascii_lowercase, ascii_uppercase, digits

import pytest

from rosterflow.llm.corpus import read_corpus, read_tokenizer_file
from rosterflow.llm.secret_scan import (
    VOCABULARY_FILE,
    document_secrets,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    with_conflicting_columns,
    create_corpus_df,
    in_order,
    generate_text,
    with_edge_case_rows,
)
from tests.support import records, collect_sorted_tuples

HIGH_ENTROPY_TOKEN = "q8Zr2LxT0vYb7NfK4mWc9PdH"


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer_file(VOCABULARY_FILE)


def reference_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_row(spark, rows, vocabulary) -> list[tuple]:
    findings = records(
        find_secrets(
            with_conflicting_columns(create_corpus_df(spark, rows)), vocabulary
        )
    )
    return in_order(
        (row["doc_id"], [tuple(span.values()) for span in row["spans"]])
        for row in findings
    )


def test_spans_use_code_point_offsets_and_are_sorted_by_start_and_kind(
    spark, vocabulary
):
    text = f"🙂 Token = '{'ab12' * 6}' AKIA{'X' * 16} passwd:short {HIGH_ENTROPY_TOKEN}"
    expected = [
        ("assign", 2, 35),
        ("hex", 11, 35),
        ("access", 37, 57),
        ("random", 71, 95),
    ]
    assert spans_by_row(spark, [(1, text)], vocabulary) == [(1, expected)]


def test_assignment_span_includes_keyword_but_only_value_is_redacted(
    spark, vocabulary, tmp_path
):
    # These credentials are fake test data.
    docs_df = create_corpus_df(
        spark, [(1, f'é "DB_PassWord": "hunter22", token=short apikey=AKIA{"X" * 16}')]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "assign:6:26,assign:41:68,access:48:68"
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    assert collect_sorted_tuples(document_secrets(spark, str(tmp_path))) == [
        (1, 2, 1, 0, digest, serialized_spans, 0)
    ]
    redacted_text = 'é "DB_PassWord": "[SECRET]", token=short apikey=[SECRET]'
    assert collect_sorted_tuples(redact_secrets(docs_df, vocabulary), "text") == [
        (redacted_text,)
    ]


def test_pattern_spans_match_reference_on_random_and_edge_case_texts(spark, vocabulary):
    rng = random.Random(1)
    fragments = [
        *"token SeCreT apikey API_KEY toKen ſecret AKIA ABCDEFGH 0123abcd é 🙂 = = : ' \"".split(),
        " ",
        "\n",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(400)]
    rows = with_edge_case_rows(
        [
            *rows,
            (500, f"{generate_text(1, 50_000)} password=hunter22"),
            (501, "a" * 23 + " " + "f" * 24),
        ]
    )
    findings = spans_by_row(spark, rows, vocabulary)
    pattern_findings = [
        (doc_id, [span for span in spans if span[0] != "random"])
        for doc_id, spans in findings
    ]
    assert in_order(pattern_findings) == in_order(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_tokenization_detects_random_keys_with_high_recall(spark, vocabulary):
    rng = random.Random(2)
    keys = [
        base64.urlsafe_b64encode(rng.randbytes(rng.choice([18, 24, 30, 48]))).decode()
        for _ in range(300)
    ]
    findings = spans_by_row(
        spark,
        [(doc_id, f"use {key} here") for doc_id, key in enumerate(keys)],
        vocabulary,
    )
    assert (
        sum(
            spans == [("random", 4, 4 + len(keys[doc_id]))]
            for doc_id, spans in findings
        )
        >= 290
    )


@pytest.mark.parametrize(
    ("alphabet", "groups", "least_found"),
    [
        pytest.param(ascii_lowercase, [24], 900, id="lower-case"),
        pytest.param(ascii_uppercase, [24], 970, id="upper-case"),
        pytest.param(ascii_uppercase, [4] * 4, 950, id="grouped"),
        pytest.param(ascii_uppercase + "234567", [32], 990, id="base32"),
        pytest.param(ascii_lowercase + digits, [25], 970, id="base36"),
    ],
)
def test_single_case_random_keys_are_not_classified_as_identifiers(
    spark, vocabulary, alphabet, groups, least_found
):
    rng = random.Random(3)
    keys = [
        "-".join("".join(rng.choices(alphabet, k=size)) for size in groups)
        for _ in range(1_000)
    ]
    findings = spans_by_row(
        spark,
        [(doc_id, f"use {key} here") for doc_id, key in enumerate(keys)],
        vocabulary,
    )
    assert (
        sum(
            spans == [("random", 4, 4 + len(keys[doc_id]))]
            for doc_id, spans in findings
        )
        >= least_found
    )


def test_identifier_exemption_applies_only_to_words_and_numbers(spark, vocabulary):
    # These keys are fake test data.
    keys = [
        "xkqjzvbwpmrtydhgflcnsuoa",
        "QXZV-KJWP-MTRB-YHGD",
        "KRSXGZLTMVRXEZLU4NFWGQ7PBDJHYCVA",
    ]
    keys += ["my_live_key_xkqjzvbwpmrtydhg", "Q-X-Z-V-K-J-W-P-M"]
    identifiers = [
        "HAVE_BROKEN_PIPE_BUF",
        "is_it_on_or_off_1",
        "2024-03-01/2024-04-01",
        "12137_94301_58659_5867e+4",
    ]
    findings = spans_by_row(spark, list(enumerate(keys + identifiers)), vocabulary)
    assert [spans for _, spans in findings] == [
        [("random", 0, len(key))] for key in keys
    ] + [[]] * len(identifiers)


def test_digests_ids_numbers_and_names_are_not_flagged(spark, vocabulary):
    digest = hashlib.sha256(b"public")
    non_secrets = [
        digest.hexdigest().upper(),
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        f"/orders/{uuid.UUID(bytes=digest.digest()[:16])}/items",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "4111111111111111 2024-03-01T10-15-00 AbstractSingletonProxyFactoryBean getHTTPResponse2Code",
        "MAX_RETRY_COUNT_PER_HOST usr/lib/x86_64-linux-gnu/libssl Donaudampfschifffahrtsgesellschaft",
    ]
    assert spans_by_row(spark, list(enumerate(non_secrets)), vocabulary) == [
        (doc_id, []) for doc_id in range(len(non_secrets))
    ]


def test_redaction_updates_text_and_length_only_for_rows_with_secrets(
    spark, vocabulary
):
    clean_rows = [
        (1, None, None, None, 7),
        (None, "", "en", "web", 0),
        *[(2, "plain", "en", "web", 99)] * 2,
    ]
    raw_text = f"{HIGH_ENTROPY_TOKEN} é token={'ab12' * 6}XY end"
    redacted_text = "[SECRET] é token=[SECRET] end"
    result_df = redact_secrets(
        with_conflicting_columns(
            create_corpus_df(spark, [*clean_rows, (3, raw_text, "fr", "web", 1)])
        ),
        vocabulary,
    )
    expected_df = with_conflicting_columns(
        create_corpus_df(
            spark, [*clean_rows, (3, redacted_text, "fr", "web", len(redacted_text))]
        )
    )
    assert (result_df.dtypes, collect_sorted_tuples(result_df)) == (
        expected_df.dtypes,
        collect_sorted_tuples(expected_df),
    )


def test_empty_table_has_no_secrets(spark, vocabulary):
    docs_df = create_corpus_df(spark, [])
    assert (
        find_secrets(docs_df, vocabulary).count()
        == redact_secrets(docs_df, vocabulary).count()
        == 0
    )


def test_recorded_corpus_matches_reference_scan(spark, recorded_data):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_corpus(spark, recorded_data), "doc_id", "text"
    ):
        spans = reference_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        kinds = [span[0] for span in spans]
        expected.append(
            (doc_id, *map(kinds.count, ("assign", "access", "hex")), digest)
        )
    assert [
        row[:5] for row in collect_sorted_tuples(document_secrets(spark, recorded_data))
    ] == expected
