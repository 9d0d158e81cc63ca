"""Prepare raw documents for training: filter, deduplicate, decontaminate, mask secrets and tokenize.

Each stage takes the previous stage's output and the location of the ``labels`` and ``benchmark`` tables. All but the
last preserve the input schema. Null text is treated as empty, rows with a null id are processed like any other,
duplicate rows are removed at deduplication, and empty input produces empty output. Texts are never truncated, and
extra columns pass through unchanged regardless of their names. Only the final result remains on disk.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py LOCATION OUTPUT
"""

from __future__ import annotations

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.sql import with_columns
from wattledger.llm import bpe
from wattledger.llm.common.workspace import Workspace, passing_results
from wattledger.llm.decontamination import drop_contaminated
from wattledger.llm.near_duplicates import drop_near_duplicates
from wattledger.llm.quality import drop_low_quality, train_quality
from wattledger.llm.queries import WORD_TOKENIZER
from wattledger.llm.secret_scan import RandomnessModel, labelled_strings, redact_secrets
from wattledger.llm.tables import read_table, get_tokenizer_path, read_training_labels
from wattledger.session import start_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return drop_low_quality(
        docs, train_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the modified documents."""
    original_text_col = f"text_{uuid4().hex}"
    masked_df = redact_secrets(
        docs.withColumn(original_text_col, docs["text"]),
        RandomnessModel.train(labelled_strings(docs)),
    )
    if "n_chars" in docs.columns:
        masked_df = with_columns(
            masked_df,
            n_chars=f"IF(text <=> {original_text_col}, n_chars, length(text))",
        )
    return masked_df.drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``packed_ids`` (little-endian 32-bit token ids) and the ``decoded`` text."""
    encoded_df = bpe.encode(docs, get_tokenizer_path(WORD_TOKENIZER), and_decode=True)
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "packed_ids", "decoded"
    )


PIPELINE_STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as staging_workspace:
        for stage_number, (_, stage) in enumerate(PIPELINE_STAGES, start=1):
            with passing_results(spark):
                docs = (
                    staging_workspace
                    if stage_number < len(PIPELINE_STAGES)
                    else Workspace(spark)
                ).keep(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "location", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(start_session(), arguments.location).write.parquet(arguments.output)
