"""Every key, password and host here is made up for the test."""

import re
import time

import duckdb
import pyarrow as pa
import pytest

from caderneta.llm.credentials import (
    STRONG_KINDS,
    find_credential_parts,
    redact_secrets,
    scan_secrets,
)
from caderneta.llm.jobs import secret_findings
from caderneta.plain_sql import build_standalone_sql
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "mAdeUp0Key1For2The3Test4/Only5+Xy6Zz7Qq8"
FAKE_HEX_KEY = "0123456789abcdef" * 2

CASES = {
    f'😀 é API_KEY : "{FAKE_HEX_KEY}"': [
        ("assign", f'API_KEY : "{FAKE_HEX_KEY}'),
        ("hex", FAKE_HEX_KEY),
    ],
    f"token=short {FAKE_ACCESS_KEY[:-1]} {FAKE_HEX_KEY[:23]} ſecret=abcdefgh": [],
    f"an id {FAKE_SECRET_KEY} on its own": [],
    "user=maria host=db.example.org https://example.org/docs": [],
    f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET_KEY}": [
        ("access", FAKE_ACCESS_KEY),
        ("secret", FAKE_SECRET_KEY),
    ],
    f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY)],
    f"client_id={FAKE_SECRET_KEY.replace('/', '').replace('+', '')}": [],
    "Server=db.test;Uid=ana;Pwd=s3cr!tw;": [
        ("endpoint", "db.test"),
        ("identifier", "ana"),
        ("secret", "s3cr!tw"),
    ],
    "pg://ana:hunter@db.test:5432/shop": [
        ("identifier", "ana"),
        ("secret", "hunter"),
        ("endpoint", "db.test:5432"),
    ],
    "login: maria\npassword: abcdef": [
        ("identifier", "maria"),
        ("assign", "password: abcdef"),
    ],
}


def reference_strong_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_weak_matches_require_nearby_complementary_part(text):
    assert [
        (part.kind, text[part.start : part.end])
        for part, _ in find_credential_parts(text)
    ] == CASES[text]


def test_scan_covers_full_text_without_prefilter_false_negatives(spark):
    rows = make_edge_case_rows(
        *CASES,
        "filler " * 50_000 + f"passwd='{FAKE_HEX_KEY}'",
        f"host=db.test {FAKE_SECRET_KEY}",
    )
    actual = collect_sorted_rows(scan_secrets(documents(spark, rows)))
    assert actual == sort_rows(
        (
            doc_id,
            [
                (part.kind, part.start, part.end, linked)
                for part, linked in find_credential_parts(text or "")
            ],
        )
        for doc_id, text in rows
    )
    strong_spans = [
        (doc_id, [span[:3] for span in spans if span.kind in STRONG_KINDS])
        for doc_id, spans in actual
    ]
    assert strong_spans == sort_rows(
        (doc_id, reference_strong_spans(text or "")) for doc_id, text in rows
    )


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for text in (
        "aB" * 100_000,
        "token " * 30_000,
        "x://" * 50_000,
        "user=ab pwd=abcdefg " * 10_000,
    ):
        find_credential_parts(text)
    assert time.process_time() - start_time < 10


def test_redaction_changes_only_matched_spans(spark):
    docs = documents(
        spark, make_edge_case_rows(f'é token = "{FAKE_HEX_KEY}" and {FAKE_ACCESS_KEY}.')
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(
        make_edge_case_rows('é [REDACTED]" and [REDACTED].')
    )


def test_empty_input_has_no_findings(spark):
    assert scan_secrets(
        documents(spark, []), carry=["doc_id", "spans"]
    ).toArrow().shape == (0, 2)


def test_job_counts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(
            connection.sql(build_standalone_sql("strong_secret_counts"))
        )
    assert_same_rows(
        secret_findings(spark, sample_dir).select(expected.column_names), expected
    )
