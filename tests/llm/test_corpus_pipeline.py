"""End-to-end tests for the corpus pipeline. The low-quality texts and the password are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import corpus_pipeline
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from wattledger.llm.common.workspace import Workspace
from wattledger.sources.files import HadoopPath
from wattledger.sources.scratch import get_scratch_root

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_tables(spark, data_dir: Path, documents=(), labels=(), benchmark=()) -> str:
    with_conflicting_columns(table(spark, documents, DOCUMENTS_DDL)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_applies_only_expected_changes(spark, tmp_path):
    rng = Random(13)
    benchmark_text, texts = generate_text(rng, 15), {
        doc_id: generate_text(rng, 120) for doc_id in range(60)
    }
    low_quality_texts = {
        doc_id: "!! ".join(generate_text(rng, 90).upper().split())
        for doc_id in range(60, 90)
    }
    labels = [(doc_id, int(doc_id in texts)) for doc_id in range(85)]
    texts |= {
        100: texts[0],
        101: f"{texts[1]} ka",
        102: f"{generate_text(rng, 90)} {benchmark_text}",
    }
    texts[103] = (
        f"{generate_text(rng, 200)} password=hunter2hunter2 {generate_text(rng, 200)}"
    )
    data_dir = write_tables(
        spark,
        tmp_path,
        (texts | low_quality_texts).items(),
        labels,
        [(1, benchmark_text)],
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    with Workspace(spark) as workspace:
        for _, stage in corpus_pipeline.PIPELINE_STAGES:
            stage_dfs.append(workspace.keep(stage(spark, stage_dfs[-1], data_dir)))
        results = [{row.doc_id: row for row in df.collect()} for df in stage_dfs]

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    dropped_ids = [
        set(before) - set(after) for before, after in zip(results, results[1:])
    ]
    assert dropped_ids == [set(low_quality_texts), {100, 101}, {102}, set(), set()]
    original, *_, masked, tokenized = results
    assert [doc_id for doc_id, row in masked.items() if row != original[doc_id]] == [
        103
    ]
    assert "password=[SECRET] " in masked[103].text and masked[103].n_chars == len(
        masked[103].text
    )
    assert "secret" in tokenized[103].decoded and "hunter" not in tokenized[103].decoded
    assert all(
        len(row.packed_ids) == 4 * row.n_tokens > 0 for row in tokenized.values()
    )


def test_pipeline_handles_edge_cases_and_cleans_up_intermediate_output(spark, tmp_path):
    rng = Random(14)
    benchmark_text = generate_text(rng, 15)
    low_quality_texts = [
        "!! ".join(generate_text(rng, 90).upper().split()) for _ in range(31)
    ]
    valid_texts = {doc_id: generate_text(rng, 120) for doc_id in range(60)}
    edge_cases = make_edge_case_documents(generate_text(rng, 100)) + [
        (None, low_quality_texts.pop()),
        *[(None, f"{generate_text(rng, 90)} {benchmark_text}")] * 2,
    ]
    labels = [(doc_id, int(not 60 <= doc_id < 90)) for doc_id in range(906)] + [
        (None, 0),
        (903, None),
    ]
    benchmark = [(1, benchmark_text), (1, benchmark_text), (2, None), (None, "")]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*valid_texts.items(), *enumerate(low_quality_texts, start=60), *edge_cases],
        labels,
        benchmark,
    )

    existing_dirs = set(HadoopPath(spark, get_scratch_root(spark)).names())
    tokenized = corpus_pipeline.run(spark, data_dir).collect()
    assert (
        len(set(HadoopPath(spark, get_scratch_root(spark)).names()) - existing_dirs)
        == 1
    )
    assert sorted((row.doc_id, row.n_tokens > 0) for row in tokenized) == [
        *((doc_id, True) for doc_id in valid_texts),
        *[
            (900, False),
            (902, False),
            (903, True),
            (904, True),
            (905, True),
            (905, True),
        ],
    ]


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()
