"""Incrementally scan texts for credentials, using only built-in Spark functions.

Each version of each path is content-addressed by the SHA-256 of its text, its *blob*. A *ledger* records which rule
versions have been applied to each blob, along with their findings. A scan evaluates only the (blob, rule) pairs missing
from the ledger, appends them, and joins the findings back to every path with that blob. Duplicates are therefore never
rescanned, a new snapshot scans only new content, and changing a rule reruns only that rule.

The ledger is an append-only Parquet directory that stores no text. Each row is self-contained, so the ledger remains
usable after interrupted or concurrent scans.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotrail.llm.staging import finish_pass, releasing_shuffles
from thermotrail.llm.texts import text_or_empty
from thermotrail.operators.lookup import salted_join
from thermotrail.sources.tables import Table

LEDGER = Table(
    "secret_ledger",
    {
        "blob": "binary",
        "rules": "array<string>",
        "spans": "array<struct<rule:string,start:bigint,end:bigint>>",
    },
)

_CHUNK_CHARS = 512


@dataclass(frozen=True)
class Rule:
    """A detection rule made of two Java regexes without capturing groups: the ``secret`` and its prefix, ``lead``.

    Matches are leftmost and non-overlapping, and are reported if the secret has at least ``min_length`` characters.
    A finding covers only the secret, or the full match if ``with_lead`` is set.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1
    with_lead: bool = False

    @property
    def pattern(self) -> str:
        """The full regex, with the secret as group 1."""
        return f"(?:{self.lead})({self.secret})" if self.lead else f"({self.secret})"

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger. It changes with any setting that could affect the findings."""
        definition = f"{'whole:' if self.lead and self.with_lead else ''}{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Values assigned to a credential-like name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published format: PEM keys, JSON web tokens, GitHub and Slack tokens, and passwords in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("service_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"[^\s/@]++(?=@)", lead=r"://[^\s/:@]++:"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_for_secrets(
    versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger for the ``text`` of every row, and return the ``path`` columns with ``findings``.

    ``path`` lists the columns that identify a version, such as file and revision. Each finding has a ``kind``, a
    ``start`` and an exclusive ``end`` in code points. Findings are sorted by start, then by rule order.

    Null or empty texts have no findings. Texts are never truncated. Null paths and duplicate rows are preserved.
    Empty input returns an empty result.
    """
    keyed_texts = versions.select(
        F.struct(*path).alias("path"), *_blob_key_columns(path)
    )
    return _join_findings(keyed_texts, ledger_dir, rules).select("path.*", "findings")


def redact_secrets(
    docs: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each finding in ``text`` with ``marker``, preserving all rows and columns of ``docs``.

    Overlapping findings share one marker. ``n_chars``, if present, is updated for redacted rows. Null texts and texts
    without findings are unchanged.
    """
    key_columns = _blob_key_columns(["doc_id"])
    flagged = _join_findings(docs.select(*key_columns), ledger_dir, rules).filter(
        "size(findings) > 0"
    )
    affected = finish_pass(flagged.dropDuplicates(["blob", "holder"]), "affected")
    df = (
        docs.select(F.struct("*").alias("row"), *key_columns)
        .drop("text")
        .join(affected, ["blob", "holder"], "left")
    )

    text = F.col("row.text")
    findings = F.col("findings")
    df = df.withColumn(
        "redacted",
        F.when(
            findings.isNotNull(),
            F.array_join(_segments_between_findings(findings, text), marker),
        ),
    )
    row = F.col("row").withField("text", F.coalesce("redacted", text))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.coalesce(F.length("redacted"), "row.n_chars"))
    return df.select(row.alias("row")).select("row.*")


def _segments_between_findings(findings: Column, text: Column) -> Column:
    """Return the text segments not covered by any finding.

    ``substring`` counts code points from the start of the string, which would take quadratic time on a long text with
    many findings. Instead, the text is chunked once and each segment is extracted from only the chunks it overlaps.
    """
    # With starts and ends sorted separately, an end that does not exceed the next start begins an uncovered segment.
    segment_starts = F.array_prepend(F.array_sort(findings.end), F.lit(0).cast("long"))
    segment_ends = F.array_append(findings.start, F.length(text).cast("long"))

    def extract_segments(chunks: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            chunk_indices = F.sequence(
                (start / _CHUNK_CHARS).cast("int"), (end / _CHUNK_CHARS).cast("int")
            )
            chunk_text = F.array_join(
                F.transform(chunk_indices, lambda index: F.get(chunks, index)), ""
            )
            return F.when(
                start <= end,
                F.substring(chunk_text, start % _CHUNK_CHARS + 1, end - start),
            )

        return F.zip_with(segment_starts, segment_ends, extract_segment)

    # Wrap the chunks in a one-element array so they are computed once. A column would be inlined into every segment.
    chunked = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return F.transform(F.array(chunked), extract_segments)[0]


def _blob_key_columns(path: Sequence[str]) -> list[Column]:
    """Return the text, its ``blob`` hash, and ``holder``, a path hash that spreads a blob's rows across tasks."""
    blob = F.unhex(F.sha2(text_or_empty(), 256))
    return [
        text_or_empty().alias("text"),
        blob.alias("blob"),
        F.xxhash64(*path).alias("holder"),
    ]


def _join_findings(
    keyed_texts: DataFrame, ledger_dir: str, rules: Sequence[Rule]
) -> DataFrame:
    paths = finish_pass(keyed_texts.drop("text"), "paths")
    _update_ledger(keyed_texts, paths, ledger_dir, rules)

    versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])
    spans = LEDGER.read_or_empty(paths.sparkSession, ledger_dir).select(
        "blob", F.inline("spans")
    )
    current_spans = spans.withColumn(
        "place", F.array_position(versions, F.col("rule")).cast("int")
    ).filter("place > 0")
    findings = F.transform(
        F.array_sort(F.collect_set(F.struct("start", "place", "end"))),
        lambda span: F.struct(
            kinds[span.place - 1].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    joined = salted_join(
        paths,
        current_spans.groupBy("blob").agg(findings.alias("findings")),
        "blob",
        spread_by="holder",
    )
    return joined.withColumn("findings", F.coalesce("findings", F.array()))


def _update_ledger(
    keyed_texts: DataFrame, paths: DataFrame, ledger_dir: str, rules: Sequence[Rule]
) -> None:
    entries = LEDGER.read_or_empty(paths.sparkSession, ledger_dir)
    applied_rules = entries.groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("met")
    )
    blobs = (
        paths.groupBy("blob")
        .agg(F.min("holder").alias("holder"))
        .join(applied_rules, "blob", "left")
    )
    missing_rules = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("met", F.array())
    )
    # Materialize the pending pairs first, so Spark broadcasts a small increment and shuffles no already scanned text.
    pending = finish_pass(
        blobs.select("blob", "holder", missing_rules.alias("rules")).filter(
            "size(rules) > 0"
        ),
        "unseen",
    )
    if not pending.isEmpty():
        with releasing_shuffles(paths.sparkSession):
            LEDGER.append(
                _scan_blobs(keyed_texts.join(pending, ["blob", "holder"]), rules),
                ledger_dir,
            )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's ``text`` with the rule versions in its ``rules`` column, and return ledger rows.

    Spark's regex functions return matches without their offsets, so each end offset is computed as the running sum of
    the match lengths and the lengths of the gaps before them.
    """
    match_arrays = blobs.select(
        "blob", "rules", F.concat(*map(_matches, rules)).alias("matches")
    )
    matches = (
        match_arrays.select("blob", "rules", F.inline_outer("matches"))
        .repartition("blob")
        .distinct()
    )
    with_offsets = matches.withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy("blob", "rule").orderBy("number")),
    )
    span = F.when(
        F.col("reported"), F.struct("rule", F.expr("end - length AS start"), "end")
    )
    return with_offsets.groupBy("blob", "rules").agg(
        F.collect_list(span).alias("spans")
    )


def _matches(rule: Rule) -> Column:
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, 1).alias("secret"),
    )

    def build_match_struct(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            (F.length(match.gap) + F.length(match.whole)).alias("advance"),
            F.length(match.whole if rule.with_lead else match.secret).alias("length"),
            (F.length(match.secret) >= rule.min_length).alias("reported"),
        )

    rule_applies = F.array_contains("rules", rule.version) & F.rlike("text", pattern)
    return F.when(rule_applies, F.transform(parts, build_match_struct)).otherwise(
        F.array()
    )
