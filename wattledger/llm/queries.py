"""Predefined queries that each apply one operator, with production settings, to the corpus tables at a location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.sql import is_in
from wattledger.llm import bpe
from wattledger.llm.collocations import find_collocations
from wattledger.llm.common.training import in_fold
from wattledger.llm.decontamination import find_contamination
from wattledger.llm.language_model import score_documents
from wattledger.llm.lattice import UnigramModel
from wattledger.llm.near_duplicates import find_near_duplicates
from wattledger.llm.neighbours import nearest_neighbours
from wattledger.llm.quality import MIN_QUALITY_SCORE, train_quality
from wattledger.llm.tables import (
    CLASSIFIER_TEST_FOLD,
    read_table,
    get_tokenizer_path,
    read_training_labels,
)
from wattledger.llm.tool_calls import MESSAGES_DDL, TOOLS_DDL, format_conversations
from wattledger.llm.toxicity import train_toxicity
from wattledger.llm.url_rules import classify_urls
from wattledger.sources.tables import has_table

WORD_TOKENIZER = "word_bpe_49k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
LANGUAGE_MODEL_TEST_FOLD = 1
# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 10-grams, and the benchmark items they match.

    ``n_near_items`` counts additional items that match when words may be up to two positions off.
    """
    documents, benchmark = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, slop=2).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_positions)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_positions) > 0 AS contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Return the 20 nearest neighbours, by inner product, of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, location, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def token_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, location, "documents"),
        get_tokenizer_path(WORD_TOKENIZER),
        and_decode=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_likelihood(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log10 probability under a subword model adapted to 80% of the corpus."""
    model = UnigramModel.from_sentencepiece(get_tokenizer_path(SUBWORD_VOCABULARY))
    return score_documents(
        read_table(spark, location, "documents"),
        model,
        in_fold(LANGUAGE_MODEL_TEST_FOLD),
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each page's crawl policy verdict and the matching rule. Pages that match no rule are allowed."""
    rules = spark.sql(
        f"FROM VALUES {', '.join(map(str, URL_RULES))} AS rules(verdict, host, path) SELECT *"
    )
    return classify_urls(read_table(spark, location, "pages"), rules)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 80% of the labels."""
    documents = read_table(spark, location, "documents")
    model = train_toxicity(documents, read_training_labels(spark, location, "toxic"))
    return _predict_labels(documents, model.score(documents["text"]), threshold=0.5)


def tool_transcripts(spark: SparkSession, location: str) -> DataFrame:
    """Return each conversation as canonical JSON, with message, call and linked result counts and validation problems.

    Calls are read from the ``tool_calls`` and ``tool_call_id`` columns, if present, and validated against the
    ``tools`` table at ``location``. If that table is missing, every tool is reported as unknown.
    """
    messages, tools = (
        spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{ddl}>>))")
        for ddl in (MESSAGES_DDL, TOOLS_DDL)
    )
    if has_table(spark, location, "tools"):
        tools = read_table(spark, location, "tools")
    messages = messages.unionByName(
        read_table(spark, location, "conversations"), allowMissingColumns=True
    )
    return format_conversations(messages, tools)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    documents = read_table(spark, location, "documents")
    model = train_quality(documents, read_training_labels(spark, location, "quality"))
    return _predict_labels(
        documents, model.score(documents["text"]), threshold=MIN_QUALITY_SCORE
    )


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return find_near_duplicates(read_table(spark, location, "documents"))


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """Return each language's top 2,000 collocations, with phrase (a), left/right (l, r) and total word (n) counts."""
    return find_collocations(read_table(spark, location, "documents")).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
        "score",
    )


def _predict_labels(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id",
        F.expr(in_fold(CLASSIFIER_TEST_FOLD)).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn("predicted", (scored["score"] >= threshold).cast("int"))
