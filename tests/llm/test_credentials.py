"""Tests for credential detection and masking. All names, keys and addresses are fake."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest

from staymetrics.llm.credentials import RULES, find_credentials, mask_credentials
from tests.compare import bag
from tests.llm.corpora import documents, edge_case_rows

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_HEX_SECRET = "0123abcd" * 3
FAKE_OPAQUE_TOKEN = "MadeUp0" * 4

CASES = {
    "assign": ("😀 TOKEN = 'abcdef'", [("assign", 2, 17)]),
    "short assign": ("token=abcde", []),
    "failed match hides what it covers": ("token=token:abcdefgh", []),
    "access": (f"x{FAKE_ACCESS_KEY}", [("access", 1, 21)]),
    "short access and hex": (f"{FAKE_ACCESS_KEY[:-1]} {FAKE_HEX_SECRET[:-1]}", []),
    "overlapping kinds": (
        f"secret:{FAKE_HEX_SECRET}",
        [("assign", 0, 31), ("hex", 7, 31)],
    ),
    "weak secret alone": (f"{FAKE_OPAQUE_TOKEN} https://example.org", []),
    "weak identifier alone": ("user: kim at https://example.org", []),
    "telling identifier": (
        f"{FAKE_ACCESS_KEY}\n{FAKE_OPAQUE_TOKEN}",
        [("access", 0, 20), ("opaque", 21, 49)],
    ),
    "three weak parts": (
        "host=db.example;uid=kim;pwd=a!b",
        [("endpoint", 0, 15), ("account", 16, 23), ("phrase", 24, 31)],
    ),
    "covered weak match": (
        "user=k passwd=abcdef",
        [("account", 0, 6), ("assign", 7, 20)],
    ),
    "other paragraph": (
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_OPAQUE_TOKEN}",
        [("access", 0, 20)],
    ),
    "other section": ("user=kim\n[next]\npwd=a!b", []),
    "just in reach": (
        f"user=kim{' ' * 200}pwd=x",
        [("account", 0, 8), ("phrase", 208, 213)],
    ),
    "just out of reach": (f"user=kim{' ' * 201}pwd=x", []),
}


def brute_force_findings(text, max_distance):
    """Return the expected findings by comparing every pair of candidate matches."""
    candidates = [
        SimpleNamespace(
            order=(match.start(), rule_index),
            rule=rule,
            start=match.start(),
            value=match.start(1),
            end=match.end(),
            scope=len(re.findall(r"\n(?=[ \t\r]*\n|\[)", text[: match.start()])),
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.check, match[1])
    ]

    def is_confirmed(candidate):
        same_scope = [other for other in candidates if other.scope == candidate.scope]
        if any(
            not o.rule.weak and o.start <= candidate.value and candidate.end <= o.end
            for o in same_scope
        ):
            return False
        nearby_rules = [
            o.rule
            for o in same_scope
            if 0
            <= max(o.start - candidate.end, candidate.start - o.end)
            <= max_distance
        ]
        roles = {rule.role for rule in nearby_rules}
        if candidate.rule.role != "endpoint":
            return {"identifier", "secret"} - {candidate.rule.role} <= roles
        return {"identifier", "secret"} <= roles or ("secret", False) in {
            r[1:3] for r in nearby_rules
        }

    return sorted(
        (c for c in candidates if not c.rule.weak or is_confirmed(c)),
        key=lambda c: c.order,
    )


@pytest.fixture(scope="module")
def case_spans(spark):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(CASES.values())]
    return dict(zip(CASES, sorted(find_credentials(documents(spark, rows)).collect())))


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(1)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET,
        FAKE_OPAQUE_TOKEN,
        "Password=",
        "api_key: '",
        "user=",
        "pwd:",
        "https://a.example",
    ]
    fragments += ["kim", "abcdefg", " ", " ", ";", "\n", "\n\n", "😀é", " " * 25]
    rows = [
        (n % 150, "".join(rng.choices(fragments, k=rng.randint(0, 25))))
        for n in range(300)
    ]
    return [
        *rows,
        *rows[:5],
        (None, f"token={FAKE_HEX_SECRET}"),
        (0, f"é {FAKE_HEX_SECRET} " * 3_000),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_spans(case_spans, case):
    assert case_spans[case].spans == CASES[case][1]


def test_spans_match_brute_force(spark, jumbles):
    actual = find_credentials(documents(spark, jumbles), reach=20).collect()
    assert Counter((row.doc_id, tuple(row.spans)) for row in actual) == Counter(
        (
            doc_id,
            tuple(
                (finding.rule.kind, finding.start, finding.end)
                for finding in brute_force_findings(text or "", 20)
            ),
        )
        for doc_id, text in jumbles
    )


def test_masks_only_credential_values(spark, jumbles):
    def mask_text(text):
        masked_positions = {
            i
            for finding in brute_force_findings(text or "", 20)
            for i in range(finding.value, finding.end)
        }
        if not masked_positions:
            return text, -1
        output_chars = (
            "#" * (i - 1 not in masked_positions) if i in masked_positions else c
            for i, c in enumerate(text)
        )
        return (result := "".join(output_chars)), len(result)

    docs = documents(spark, [(*row, -1) for row in jumbles], ", n_chars bigint")
    expected = [(doc_id, *mask_text(text)) for doc_id, text in jumbles]
    result = mask_credentials(docs, reach=20, mask="#")
    assert result.dtypes == docs.dtypes
    assert bag(result) == bag(documents(spark, expected, ", n_chars bigint"))


def test_empty_input(spark):
    assert find_credentials(documents(spark, [])).collect() == []
    assert mask_credentials(documents(spark, [])).collect() == []
