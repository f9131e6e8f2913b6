"""From raw documents to token ids for training: filter, deduplicate, redact, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one. All stages except the last preserve the input schema,
including any extra columns. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from thermotrail.llm.bpe import encode_documents
from thermotrail.llm.mixing import apply_mix
from thermotrail.llm.quality import filter_by_quality
from thermotrail.llm.queries import (
    MAX_DIFFERING_BITS,
    RANKS_FILE,
    SHINGLE_WORDS,
    quality_model,
    plan_standard_mix,
    tokenizer_file,
)
from thermotrail.llm.secrets import redact_secrets
from thermotrail.llm.simhash import drop_near_duplicates
from thermotrail.llm.staging import read_corpus_table, finish_pass
from thermotrail.session import build_session
from thermotrail.sources.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty text), too repetitive or classified as low quality.

    The classifier is trained on the labels in ``sf_dir``.
    """
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster (nulls last)."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No rows are dropped, and text without secrets is unchanged."""
    return redact_secrets(docs, scratch_folder(spark, "ledger").path)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that every source, including null, reaches its target size."""
    return apply_mix(docs, plan_standard_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the packed ``token_ids`` for each row. Null text yields no tokens."""
    return encode_documents(docs, tokenizer_file(RANKS_FILE)).drop("token_offsets")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", remove_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = finish_pass(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
