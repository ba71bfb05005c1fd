"""Each job covers its entire input table, and each pipeline stage removes only the documents it targets."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode

import corpus_pipeline
from tests.llm.samples import replace_random_words, prose
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.llm import jobs, sql
from tillhouse.llm.__main__ import main

CLEAN = range(100)
JUNK = range(100, 130)
TOXIC = range(130, 160)
COPIES = range(160, 170)
LEAKS = range(170, 175)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Create a data directory with documents of each category. The junk text and insults are synthetic."""

    def make_toxic_text(seed):
        words = prose(seed, 100).split()
        for position, insult in zip(
            random.Random(seed).sample(range(100), 4), ["grobnag", "zyxxle"] * 2
        ):
            words[position] = insult
        return " ".join(words)

    texts = {doc_id: prose(1000 + doc_id, 100) for doc_id in CLEAN}
    texts |= {doc_id: prose(doc_id).upper().replace(" ", "!! ") for doc_id in JUNK}
    texts |= {doc_id: make_toxic_text(doc_id) for doc_id in TOXIC}
    texts |= {
        doc_id: replace_random_words(texts[doc_id % 3], doc_id, doc_id % 2)
        for doc_id in COPIES
    }
    texts |= {
        doc_id: f"{prose(doc_id)} {prose(2000, 25)} {prose(doc_id + 50)}"
        for doc_id in LEAKS
    }
    tables = {
        "documents": [
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        "labels": [
            (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC)) for doc_id in texts
        ],
        "benchmark": [(1, prose(2000, 25))],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(jobs.SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_targeted_documents(spark, corpus, tmp_path):
    result_df = corpus_pipeline.run(spark, corpus, output=str(tmp_path))
    remaining_ids = {*CLEAN, *JUNK, *TOXIC, *COPIES, *LEAKS}
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, (JUNK, TOXIC, COPIES, LEAKS)
    ):
        remaining_ids -= set(removed_ids)
        stage_output = pq.read_table(tmp_path / name)
        assert sorted(stage_output["doc_id"].to_pylist()) == sorted(remaining_ids)
        assert stage_output.column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
    assert collect_sorted_rows(result_df.select("doc_id", "round_trip")) == [
        (doc_id, True) for doc_id in CLEAN
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus, odd_docs, no_docs, name, stage
):
    result_df = stage(spark, odd_docs, corpus)
    wordless_ids = [] if name == "quality" else [1, 2, 3]
    duplicate_ids = [5] * (2 if name == "near_copies" else 3)
    retained_df = result_df.where("doc_id IS NULL OR doc_id BETWEEN 1 AND 5").select(
        "doc_id", "key"
    )
    assert collect_sorted_rows(retained_df) == [
        (doc_id, "key") for doc_id in (None, *wordless_ids, 4, *duplicate_ids)
    ]
    assert name == "sentencepiece" or result_df.columns == odd_docs.columns
    assert stage(spark, no_docs, corpus).isEmpty()


@pytest.mark.parametrize("job", jobs.JOBS)
def test_each_job_covers_all_input_keys(spark, sample_data, job):
    result_df = job(spark, sample_data)
    if job is jobs.pack_token_ids:
        result_df = result_df.select(explode("doc_ids").alias("doc_id")).distinct()
    key = result_df.columns[0]
    table_name = {"page_id": "pages", "conv_id": "conversations"}.get(key, "documents")
    assert collect_sorted_rows(result_df.select(key)) == collect_sorted_rows(
        jobs.read_corpus(spark, sample_data, table_name).select(key).distinct()
    )


@pytest.mark.parametrize(
    ("job", "is_right", "accuracy"),
    [
        (jobs.grade_documents, "int(selected) = quality", 0.98),
        (jobs.score_toxicity, "predicted = toxic", 0.95),
    ],
)
def test_classifier_accuracy_on_held_out_labels(spark, job, is_right, accuracy):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored_df = job(spark, data_dir).join(
        jobs.read_corpus(spark, data_dir, "labels").where(jobs.is_held_out()), "doc_id"
    )
    assert scored_df.selectExpr(f"avg(int({is_right}))").first()[0] >= accuracy


def test_near_duplicate_groups_match_reference_sql(spark, sample_data):
    expected = run_sql(sql.NEAR_DUPLICATE_GROUPS, sample_data, jobs.SCHEMAS)
    assert_same_rows(jobs.group_near_copies(spark, sample_data), expected)


def test_license_phrases_match_reference_sql(spark, sample_data):
    result_df = jobs.scan_licenses(spark, sample_data).drop("labels", "score")
    assert_same_rows(result_df, run_sql(sql.LICENSE_PHRASES, sample_data, jobs.SCHEMAS))


def test_cli_lists_all_jobs_and_shows_help(capsys):
    main([])
    assert {job.__name__ for job in jobs.JOBS} <= set(capsys.readouterr().out.split())
    with pytest.raises(SystemExit):
        main(["pack_token_ids", "--help"])
    assert "--sequence-length" in capsys.readouterr().out


def test_guide_examples_run(spark, corpus, tmp_path):
    namespace = {
        name: jobs.read_corpus(spark, corpus, name)
        for name in ("documents", "labels", "benchmark")
    }
    namespace |= {"spark": spark, "docs": namespace["documents"], "output": tmp_path}
    namespace["vocabulary"] = jobs.tokenizer_path(jobs.BYTE_BPE_FILE)
    guide_path = Path(__file__).resolve().parents[2] / "docs" / "corpus.md"
    for example in re.findall(
        r"```python\n(.*?)```", guide_path.read_text(), re.DOTALL
    ):
        exec(example, namespace)
    assert (
        namespace["input_ids"].shape
        == namespace["position_ids"].shape
        == (len(namespace["batch"]), 2048)
    )
