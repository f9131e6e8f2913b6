"""Queries that run each operator on a full input table with production settings and return a compact report.

Texts, spans and token ids are reported as SHA-256 digests here. The operators themselves return them in full.
"""

import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.llm.bpe import PACKED_DTYPE, decode_documents, encode_documents
from thermotrail.llm.classifier import Classifier
from thermotrail.llm.graph_search import nearest_neighbours
from thermotrail.llm.mixing import cyclic_weights, plan_mix
from thermotrail.llm.quality import evaluate_quality, train_quality_model
from thermotrail.llm.secrets import BASE_RULES, DEFAULT_RULES, Rule, scan_for_secrets
from thermotrail.llm.simhash import group_near_duplicates
from thermotrail.llm.staging import read_corpus_table
from thermotrail.llm.substrings import remove_repeated_passages
from thermotrail.llm.templates import extract_main_text
from thermotrail.llm.token_counts import count_tokens
from thermotrail.llm.warc import describe_records, read_records, write_archive
from thermotrail.sources.scratch import scratch_folder

PASSAGE_WORDS = 13
SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
CONTEXT_TOKENS = 1024
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Train the quality classifier on the labelled documents in ``data_dir``."""
    return train_quality_model(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix of 1.5 times the corpus size, with at most two copies of each document."""
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_REPEATS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents, and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, its source's target size and the number of words it adds to the standard mix."""
    plan = plan_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in scratch space, then read back and describe its records."""
    archive_path = scratch_folder(spark, "archive").path
    index = write_archive(read_corpus_table(spark, data_dir, "pages"), archive_path)
    return describe_records(read_records(index, archive_path))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SHINGLE_WORDS,
        MAX_DIFFERING_BITS,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of the secrets in each document, scanning with a new ledger in scratch space.

    Each span covers the full match, so an assignment starts at its name rather than its value.
    """
    rules = [replace(rule, with_lead=True) for rule in DEFAULT_RULES]
    scanned = scan_for_secrets(
        read_corpus_table(spark, data_dir, "documents"),
        scratch_folder(spark, "ledger").path,
        rules,
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(_filter_findings([rule])).cast("long").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        F.sha2(_format_findings(_filter_findings(BASE_RULES)), 256).alias(
            "base_sha256"
        ),
        _format_findings(_filter_findings(DEFAULT_RULES)).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    ranks_path = tokenizer_file(RANKS_FILE, tokenizer_dir)
    decoded = decode_documents(
        encode_documents(read_corpus_table(spark, data_dir, "documents"), ranks_path),
        ranks_path,
    )
    return decoded.selectExpr(
        "doc_id",
        f"length(token_ids) div {PACKED_DTYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings,
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0),
        NEIGHBOURS,
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(TOKENIZER_FILE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _filter_findings(rules: Sequence[Rule]) -> Column:
    return F.filter(
        "findings", lambda finding: finding.kind.isin([rule.kind for rule in rules])
    )


def _format_findings(findings: Column) -> Column:
    return F.array_join(
        F.transform(
            findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
