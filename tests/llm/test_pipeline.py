"""Test the pipeline end to end and every query on empty tables. All PII here is synthetic."""

import pytest

import corpus_pipeline
from tests.comparing import assert_loads_without_package, assert_same_rows
from tests.llm.corpora import random_text, write_corpus
from threadmill.llm import attention, pieces, quality_classifier, queries, unigram
from threadmill.llm.steps import materialize
from threadmill.sources.workspace import get_shared_folder


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, codec):
    benchmark_text = random_text(1, 12)
    long_text = random_text(2, 30_000)
    rows = [
        (1, random_text(3, 60).upper()),
        (2, random_text(3, 60)),
        (3, long_text),
        (3, long_text),
        (4, long_text + " more"),
        (5, f"{random_text(4, 60)} {benchmark_text}"),
        (6, f"{random_text(5, 60)} ann@mail.example.org"),
        (None, random_text(6, 60)),
        (7, None),
        (8, ""),
    ]
    data_dir = write_corpus(tmp_path, rows, [(1, benchmark_text)]).folder
    docs, doc_ids_by_stage = queries.read(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == queries.read(spark, data_dir).dtypes
        docs = materialize(stage(spark, docs, data_dir))
        assert all(get_shared_folder(spark) in file for file in docs.inputFiles())
        doc_ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        )
    assert doc_ids_by_stage == [
        [0, 2, 3, 3, 4, 5, 6],
        [0, 2, 3, 5, 6],
        [0, 2, 3, 6],
        [0, 2, 3, 6],
        [0, 2, 3, 6],
    ]

    expected_texts = {
        2: random_text(3, 60),
        3: long_text,
        6: f"{random_text(5, 60)} [EMAIL]",
        None: random_text(6, 60),
    }
    decoded_df = pieces.decode(docs, codec).select(
        "doc_id", "text", "n_chars", "round_trip"
    )
    assert_same_rows(
        decoded_df,
        [(doc_id, text, len(text), True) for doc_id, text in expected_texts.items()],
    )


def test_executor_code_unpickles_without_package(codec):
    kernels = (
        attention.AttentionModel,
        quality_classifier.hashed_features,
        unigram.look_up,
    )
    assert_loads_without_package(codec, *kernels)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.benchmark_overlap,
        queries.shard_layout,
        queries.quality_grades,
        queries.language_model_scores,
        queries.quality_verdicts,
        queries.personal_data_spans,
        queries.piece_ids,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    result = query(spark, empty_corpus.folder)
    assert result.columns[0] == "doc_id" and result.collect() == []
