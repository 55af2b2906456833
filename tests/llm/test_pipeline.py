"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator
from tests.rows import values
from tests.test_lost_tasks import flaky
from voltweave.plans.workspace import materialise

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def write_tables(make, data_dir, document_rows, benchmark_rows):
    make.table(DOCUMENT_SCHEMA, document_rows).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make.table("item_id long, text string", benchmark_rows).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_produces_expected_output_despite_task_failures(
    spark, make, tmp_path
):
    generators = {lang: TextGenerator(1, lang) for lang in ("aa", "bb")}
    clean_texts = [
        (generators[lang].text(120), lang) for lang in generators for _ in range(100)
    ]
    benchmark_item = generators["aa"].text(30)
    duplicates = [clean_texts[0], (generators["aa"].edited(clean_texts[1][0], 1), None)]
    leak = (f"{generators['aa'].text(80)} {benchmark_item}", "aa")
    texts = [
        *clean_texts,
        leak,
        *duplicates,
        *((text, "aa") for text in EDGE_CASE_TEXTS),
    ]
    rows = [
        (n, *labelled_text, "hot" if n % 10 else "small")
        for n, labelled_text in enumerate(texts)
    ]
    data_dir = write_tables(make, tmp_path, rows, [(0, benchmark_item)])

    docs = make.table(DOCUMENT_SCHEMA, rows)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        docs = materialise(stage(spark, flaky(docs), data_dir), name)
        ids_by_stage[name] = sorted(values(docs, "doc_id"))
    assert ids_by_stage["language_id"] == list(range(203))
    assert ids_by_stage["near_dedup"] == list(range(201))
    assert ids_by_stage["decontamination"] == list(range(200))
    assert (
        ids_by_stage["mixing"] == ids_by_stage["sharding"]
        and len(ids_by_stage["mixing"]) == 200
    )
    assert Counter(values(docs, "source"))["small"] > 50
    assert_same_rows(corpus_pipeline.run(spark, data_dir).collect(), docs.collect())


def test_empty_input_returns_no_rows(spark, make, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(make, tmp_path, [], []))
    assert result.isEmpty() and result.columns[-2:] == ["slot", "shard"]
