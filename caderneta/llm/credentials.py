"""Secret detection and redaction, including multi-part credentials detected by proximity.

Strong findings are reported on a pattern match alone. Weak candidates, such as usernames, random-looking strings
and hosts, are common in harmless text. They are reported only when an interval join finds a complementary part
nearby in the same scope: a secret needs an identifier or an endpoint, and vice versa. Blank lines and section
headers end a scope.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, struct

from caderneta.llm.batches import Columns, map_texts, named

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
STRONG_KINDS = ("assign", "access", "hex")
KINDS = (*STRONG_KINDS, IDENTIFIER, SECRET, ENDPOINT)

MAX_GAP_CHARS = 200
REDACTED = "[REDACTED]"


class Finding(NamedTuple):
    """A matched span [start, end) in code points, with its match kind and its role in a credential."""

    start: int
    end: int
    kind: str
    role: str


@dataclass(frozen=True)
class _DetectionRule:
    """A regex rule yielding leftmost non-overlapping matches, skipping any with a `value` shorter than `least`."""

    kind: str
    role: str
    pattern: str
    least: int = 0

    def parts(self, text: str) -> Iterator[Finding]:
        span_group = 0 if self.kind in STRONG_KINDS else "value"
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match["value"]) >= self.least:
                yield Finding(*match.span(span_group), self.kind, self.role)


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAMES = "pass|pwd|passphrase|credentials?|auth|signature|(?:access|account|private|secret|shared)[_-]?key"
_IDENTIFIER_NAMES = "user(?:_?name)?|login|uid|account_?name|(?:client|app|account|key|tenant|user)[_ -]?s?id"
_ENDPOINT_NAMES = "host(?:name)?|server|endpoint|address"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_KEY_CHARACTER}*?[{char_range}])" for char_range in ("A-Z", "a-z", "0-9")
)
_SCHEME = r"\b[a-z][a-z0-9+]{1,20}://"

_RULES = (
    _DetectionRule(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    _DetectionRule("hex", SECRET, r"(?P<value>[0-9a-f]{24,})"),
    _DetectionRule(
        SECRET,
        SECRET,
        rf"""(?i)(?<![a-z])(?:{_SECRET_NAMES}){_ASSIGNMENT}(?P<value>[^\s"',;\[\]]+)""",
        6,
    ),
    _DetectionRule(
        SECRET,
        SECRET,
        rf"(?<![\w+/.-])(?!//){_MIXED_CHARS_LOOKAHEAD}(?P<value>{_KEY_CHARACTER}{{24,}}={{0,2}})",
    ),
    _DetectionRule(SECRET, SECRET, r"://[^\s:/@]*:(?P<value>[^\s/@\[\]]+)@"),
    _DetectionRule("access", IDENTIFIER, r"(?P<value>AKIA[A-Z0-9]+)", 20),
    _DetectionRule(
        IDENTIFIER,
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:{_IDENTIFIER_NAMES}){_ASSIGNMENT}(?P<value>[\w.@+-]+)",
        2,
    ),
    _DetectionRule(IDENTIFIER, IDENTIFIER, r"\b(?P<value>ASIA[A-Z0-9]{16})\b"),
    _DetectionRule(IDENTIFIER, IDENTIFIER, r"://(?P<value>[^\s:/@\[\]]+):[^\s/@]+@"),
    _DetectionRule(
        ENDPOINT, ENDPOINT, rf"{_SCHEME}(?:[^\s/@]*@)?(?P<value>[\w.-]*\w(?::\d+)?)"
    ),
    _DetectionRule(
        ENDPOINT,
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:{_ENDPOINT_NAMES}){_ASSIGNMENT}(?!{_SCHEME})(?P<value>[\w.-]*\w(?::\d+)?)",
    ),
)

# Any text with a finding matches _PREFILTER_PATTERN, or both _LONG_RUN and _MIXED_RUN. These linear-time checks
# let most texts skip the full rule set.
_PREFILTER_PATTERN = (
    rf"(?i:password|passwd|secret|token|api_?key|{_SECRET_NAMES}){_ASSIGNMENT}"
    r"|AKIA|[0-9a-f]{24}|://[^\t\n\r :/@]*:[^\t\n\r /@]+@"
)
_LONG_RUN = f"{_KEY_CHARACTER}{{24}}"
_MIXED_RUN = f"[A-Z]{_KEY_CHARACTER}*[0-9]|[0-9]{_KEY_CHARACTER}*[A-Z]"

_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[^\[\]\n]*\][ \t\r]*\n|---)")


def _filter_nearby(
    findings: list[Finding], others: list[Finding], max_gap: int
) -> Iterator[Finding]:
    """Interval semi-join: yield the findings within `max_gap` of any of `others`, which must be sorted by start."""
    starts = [other.start for other in others]
    max_ends = list(accumulate((other.end for other in others), max))
    for finding in findings:
        num_candidates = bisect_right(starts, finding.end + max_gap)
        if num_candidates and max_ends[num_candidates - 1] >= finding.start - max_gap:
            yield finding


def find_credential_parts(
    text: str, max_gap: int = MAX_GAP_CHARS
) -> list[tuple[Finding, bool]]:
    """Return (finding, linked) pairs sorted by start and kind, where linked means a complementary part is nearby."""
    matches = sorted({finding for rule in _RULES for finding in rule.parts(text)})
    strong_matches = [finding for finding in matches if finding.kind in STRONG_KINDS]
    starts = [m.start for m in strong_matches]
    max_ends = [0, *accumulate((m.end for m in strong_matches), max)]
    candidates = [
        m
        for m in matches
        if m.kind in STRONG_KINDS or max_ends[bisect_right(starts, m.start)] < m.end
    ]
    scope_ends = [match.start() for match in _SCOPE_END.finditer(text)]
    linked = set()
    for _, scope_findings in groupby(
        candidates, lambda finding: bisect_right(scope_ends, finding.start)
    ):
        secrets, non_secrets = [], []
        for finding in scope_findings:
            (secrets if finding.role == SECRET else non_secrets).append(finding)
        # A random-looking username or hostname can also match as a secret; don't link it to itself.
        non_secret_spans = {(finding.start, finding.end) for finding in non_secrets}
        secrets = [
            finding
            for finding in secrets
            if (finding.start, finding.end) not in non_secret_spans
        ]
        linked.update(
            _filter_nearby(secrets, non_secrets, max_gap),
            _filter_nearby(non_secrets, secrets, max_gap),
        )
    findings = sorted(
        linked.union(strong_matches),
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )
    return [(finding, finding in linked) for finding in findings]


def _iter_findings(
    texts: pa.Array, max_gap: int
) -> Iterator[tuple[int, str, list[tuple[Finding, bool]]]]:
    """Yield (row index, text, findings) for each text that passes the prefilter."""

    def find_matching_rows(values: pa.Array, pattern: str) -> np.ndarray:
        return np.flatnonzero(
            pc.match_substring_regex(values.cast(pa.large_binary()), pattern)
        )

    long_run_rows = find_matching_rows(texts, _LONG_RUN)
    candidate_rows = np.union1d(
        find_matching_rows(texts, _PREFILTER_PATTERN),
        long_run_rows[find_matching_rows(texts.take(long_run_rows), _MIXED_RUN)],
    )
    for row, text in zip(candidate_rows, texts.take(candidate_rows).to_pylist()):
        yield row, text, find_credential_parts(text, max_gap)


def scan_secrets(
    docs: DataFrame,
    text_column: str = "text",
    carry: Sequence[str] = ("doc_id",),
    max_gap: int = MAX_GAP_CHARS,
) -> DataFrame:
    """Return each row's `carry` columns and `spans`, an array of (kind, start, end, linked) sorted by start and kind.

    Offsets are zero-based code points, and `end` is exclusive. The strong kinds are `assign` (a password, secret,
    token or API key set to six or more characters), `access` (a cloud access key id) and `hex` (24 or more hex
    digits). The weak kinds are `identifier`, `secret` and `endpoint`. `linked` is true when a complementary part
    is within `max_gap` characters. Null and empty texts have no spans, and texts are never truncated. Duplicate
    rows each get a result, and a `carry` column named `spans` is replaced.
    """

    def detect_spans(texts: pa.Array) -> Columns:
        spans = [[]] * len(texts)
        for row, _, findings in _iter_findings(texts, max_gap):
            spans[row] = [
                (finding.kind, finding.start, finding.end, linked)
                for finding, linked in findings
            ]
        return [spans]

    schema = (
        "spans array<struct<kind: string, start: bigint, end: bigint, linked: boolean>>"
    )
    return map_texts(docs, text_column, detect_spans, schema, carry)


def _redact_text(text: str, findings: list[tuple[Finding, bool]]) -> str:
    segments, cursor = [], 0
    for finding, _ in findings:
        if finding.start >= cursor:
            segments += [text[cursor : finding.start], REDACTED]
        cursor = max(cursor, finding.end)
    return "".join(segments) + text[cursor:]


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    length_column: str | None = None,
    max_gap: int = MAX_GAP_CHARS,
) -> DataFrame:
    """Replace each span found by `scan_secrets` with REDACTED, merging overlaps and keeping all rows and columns.

    If `length_column` exists, it is updated with the length of each redacted text. Rows with no findings,
    including those with null text, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        redacted_texts = [None] * len(texts)
        for row, text, findings in _iter_findings(texts, max_gap):
            redacted_texts[row] = _redact_text(text, findings) if findings else None
        return [redacted_texts]

    wrapped = docs.select(struct("*").alias("doc"), named(text_column).alias("text"))
    scanned = map_texts(wrapped, "text", redact_batch, "changed string", ["doc"])
    columns = {name: col("doc")[name] for name in docs.columns}
    columns[text_column] = coalesce("changed", columns[text_column])
    if length_column in columns:
        columns[length_column] = coalesce(length("changed"), columns[length_column])
    return scanned.select(*[value.alias(name) for name, value in columns.items()])
