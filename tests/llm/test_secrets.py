import hashlib
import random
import re
from dataclasses import replace

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_text,
    stored_rows,
)
from thermotrail.llm import queries
from thermotrail.llm.secrets import (
    BASE_RULES,
    LEDGER,
    Rule,
    redact_secrets,
    scan_for_secrets,
)

# All credentials in this file are fake test values.
HEX_SECRET = "0123456789abcdef01234567"
AWS_ACCESS_KEY = "AKIA" + "TEST" * 4
TEXTS_WITH_SECRETS = [
    f'😀é TOKEN = "{HEX_SECRET}" and {AWS_ACCESS_KEY}',
    f"{HEX_SECRET[:-1]} {HEX_SECRET.upper()} {AWS_ACCESS_KEY[:-1]} x{AWS_ACCESS_KEY}{AWS_ACCESS_KEY}",
    "password:12345 passwd='123456' Api_Key\" : abc.def apikey=a=b=c=d",
    "token=token = swallowed secret\t= tabbed paſſword=folded toKen=kelvin".replace(
        "K", "K"
    ),
    f"secret={AWS_ACCESS_KEY}{'1' * 24}",
]


def reference_findings(text, whole=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def collect_scan_results(docs, ledger_path, **options):
    rows = scan_for_secrets(docs, str(ledger_path), **options).collect()
    return sorted_rows(
        (*row[:-1], [tuple(finding) for finding in row.findings]) for row in rows
    )


def test_scan_matches_reference_on_edge_cases_and_boundaries(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS_WITH_SECRETS,
        f"{random_text(1, 100)} {HEX_SECRET} " * 3000,
        *[TEXTS_WITH_SECRETS[0]] * 100,
    ]
    rows = [
        *enumerate(texts),
        (None, HEX_SECRET),
        (900, AWS_ACCESS_KEY),
        (900, AWS_ACCESS_KEY),
        (900, HEX_SECRET),
    ]
    assert collect_scan_results(documents(spark, rows), tmp_path) == sorted_rows(
        (doc_id, reference_findings(text)) for doc_id, text in rows
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan_revisions(revisions, rules):
        rows = [
            (path, text, f"r{n}")
            for n, files in enumerate(revisions)
            for path, text in enumerate(files)
        ]
        results = collect_scan_results(
            documents(spark, rows), tmp_path, rules=rules, path=["doc_id", "source"]
        )
        scanned_pair_count = (
            LEDGER.read(spark, str(tmp_path)).agg(F.sum(F.size("rules"))).first()[0]
        )
        return [row for row in results if row[2]], scanned_pair_count

    history = [
        [HEX_SECRET, "clean"],
        ["clean", "clean"],
        ["clean", HEX_SECRET, HEX_SECRET[:20]],
    ]
    expected_leaks = [(0, "r0", [("hex", 0, 24)]), (1, "r2", [("hex", 0, 24)])]
    assert scan_revisions(history[:2], BASE_RULES) == (expected_leaks[:1], 2 * 3)
    assert scan_revisions(history, BASE_RULES) == (expected_leaks, 3 * 3)
    broader_rules = (*BASE_RULES[:2], Rule("hex", "[0-9a-f]{20,}"))
    assert scan_revisions(history, broader_rules) == (
        [*expected_leaks, (2, "r2", [("hex", 0, 20)])],
        3 * 4,
    )
    assert scan_revisions(history, BASE_RULES) == (expected_leaks, 3 * 4)


def test_redaction_replaces_only_secrets(spark, tmp_path):
    expected_by_text = {
        TEXTS_WITH_SECRETS[0]: '😀é TOKEN = "#" and #',
        TEXTS_WITH_SECRETS[4]: "secret=#",
        f"{HEX_SECRET} first": "# first",
        "see postgres://admin:made-up@db.example.org:5432/x": "see postgres://admin:#@db.example.org:5432/x",
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- end": "# end",
        f"ghp_{'X' * 36} xoxb-{'X' * 12} eyJ{'x' * 8}.eyJ{'y' * 8}.{'z' * 8}": "# # #",
        **{text: text for text in [*EDGE_CASE_TEXTS, "http://example.org:80/a@b"]},
    }
    docs = documents(
        spark, [*enumerate(expected_by_text), (None, HEX_SECRET), (None, HEX_SECRET)]
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    redacted_df = redact_secrets(docs, str(tmp_path), marker="#")
    assert redacted_df.dtypes == docs.dtypes
    expected_texts = [*enumerate(expected_by_text.values()), (None, "#"), (None, "#")]
    expected = (
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in expected_texts
    )
    assert sorted_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect()
    ) == sorted_rows(expected)


def test_redacts_secrets_at_every_offset_in_long_text(spark, tmp_path):
    fillers = [f" {'😀é' * (n % 7)}\n" for n in range(50_000)] + [
        " " * size for size in (511, 512, 513, 3000)
    ]
    expected_by_text = {
        HEX_SECRET.join(fillers): "#".join(fillers),
        **{HEX_SECRET.rjust(size): "#".rjust(size - 23) for size in (512, 1024)},
    }
    redacted_df = redact_secrets(
        documents(spark, enumerate(expected_by_text)), str(tmp_path), marker="#"
    )
    assert dict(redacted_df.select("doc_id", "text").collect()) == dict(
        enumerate(expected_by_text.values())
    )


def test_sample_corpus_findings_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text"):
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_findings(text, whole=True)
        )
        counts = [spans.count(rule.kind) for rule in BASE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert any(row[-1] for row in expected)
    assert sorted_rows(
        queries.secret_findings(spark, sample_dir).collect()
    ) == sorted_rows(expected)


def test_report_uses_full_match_spans(spark, tmp_path):
    keywords = ["password", "PassWd", "secret", "TOKEN", "api_key", "apiKey", "ſecret"]
    fragments = [
        *keywords,
        *"=:=:\"' \t\n\0-😀é",
        " = ",
        "12345",
        "made.up",
        HEX_SECRET,
        HEX_SECRET[:-1],
        AWS_ACCESS_KEY,
        AWS_ACCESS_KEY[:-1],
    ]
    rng = random.Random(0)
    texts = ['é token = "made.up" token=short', *EDGE_CASE_TEXTS, *TEXTS_WITH_SECRETS]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(2000)]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    for row, text in zip(actual, texts, strict=True):
        kinds = [kind for kind, *_ in reference_findings(text)]
        assert row[1:4] == tuple(kinds.count(rule.kind) for rule in BASE_RULES)
    assert actual[0].spans == "assign:2:18"
    expected_spans = (
        ",".join(
            ":".join(map(str, span)) for span in reference_findings(text, whole=True)
        )
        for text in texts
    )
    assert [row.base_sha256 for row in actual] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]


def test_ledger_distinguishes_full_match_and_secret_only_rules(spark, tmp_path):
    docs = documents(spark, [(1, "token=made.up")])
    secret_only_rule = BASE_RULES[0]
    assert collect_scan_results(docs, tmp_path, rules=[secret_only_rule]) == [
        (1, [("assign", 6, 13)])
    ]
    assert collect_scan_results(
        docs, tmp_path, rules=[replace(secret_only_rule, with_lead=True)]
    ) == [(1, [("assign", 0, 13)])]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_scan_results(documents(spark, []), tmp_path / "new") == []
