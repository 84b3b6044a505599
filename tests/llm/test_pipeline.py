"""Tests for the corpus pipeline: synthetic cases, resuming after a failure, and empty input."""

import random

import pytest

import corpus_pipeline
from mainsight.llm.__main__ import main
from mainsight.llm.corpus import SCHEMAS, Corpus
from tests.builders import collect_column, make_df, collect_sorted_rows
from tests.llm.texts import documents, generate_sentences, with_conflicting_columns


def write_corpus(spark, folder, texts, labels):
    documents(spark, texts).write.parquet(str(folder / "documents.parquet"))
    make_df(spark, SCHEMAS["labels"], labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return Corpus(spark, str(folder))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Build a synthetic corpus: 100 clean, 20 low-quality, 20 toxic, 20 duplicate, 2 empty texts."""
    rng = random.Random(13)
    clean = [generate_sentences(rng, 15) for _ in range(100)]
    low_quality = [generate_sentences(rng, 15).replace(" ", "$$$ ") for _ in range(20)]
    toxic = [
        generate_sentences(rng, 7)
        + "You nitwit. "
        + generate_sentences(rng, 7)
        + "Nitwit!"
        for _ in range(20)
    ]
    duplicates = clean[:10] + [text + "Thanks." for text in clean[10:20]]
    labels = [
        (n, int(not 100 <= n < 120), int(120 <= n < 140)) for n in range(0, 140, 2)
    ]
    texts = [*clean, *low_quality, *toxic, *duplicates, None, ""]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts, labels)


def test_stages_drop_expected_docs_and_failed_run_resumes(
    spark, planted, store, monkeypatch
):
    def fail_stage(*args):
        raise OSError("power cut")

    *filter_stages, packing_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*filter_stages, ("packing", fail_stage)]
    )
    with pytest.raises(OSError, match="power cut"):
        corpus_pipeline.run(spark, planted.location, store.folder)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((n, fail_stage) for n, _ in filter_stages), packing_stage],
    )
    pieces_df = corpus_pipeline.run(spark, planted.location, store.folder)

    assert {
        name: collect_column(store.read(name), "doc_id", [])
        for name, _ in filter_stages
    } == {
        "quality_rules": [*range(100), *range(120, 160)],
        "toxicity": [*range(100), *range(140, 160)],
        "near_duplicates": [*range(100)],
    }
    assert collect_sorted_rows(store.read("near_duplicates")) == collect_sorted_rows(
        planted.documents.where("doc_id < 100")
    )
    assert collect_column(pieces_df.where("start = 0"), "doc_id", []) == [*range(100)]
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run(spark, "elsewhere", store.folder)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_good_quality, corpus_pipeline.keep_non_toxic]
)
def test_filter_preserves_columns_with_conflicting_names(spark, planted, stage):
    docs = with_conflicting_columns(
        planted.documents.where("doc_id < 5"), "kept", "score", "predicted", "n_words"
    )
    assert sorted(stage(spark, docs, planted.location).collect()) == sorted(
        docs.collect()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    empty_corpus = write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, empty_corpus.location).collect() == []


def test_cli_runs_query(spark, planted, store):
    main(
        [
            "quality_verdicts",
            "--input",
            planted.location,
            "--output",
            store.path("verdicts"),
        ]
    )
    assert store.read("verdicts").where("kept").count() == 140
