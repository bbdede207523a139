# All text in this file, including the toxic language and the credential, is synthetic test data.

from collections import Counter

import pytest

import corpus_pipeline
from chequered.llm.tables import read_corpus_table
from chequered.sources.tables import create_small_df, write_tables
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    random_alpha_text,
    with_passthrough_columns,
)

DOCS_SCHEMA = {
    "doc_id": "long",
    "text": "string",
    "source": "string",
    "n_chars": "long",
}
LABELS_SCHEMA = {"doc_id": "long", "quality": "int", "toxic": "int"}
PASSTHROUGH_COLUMNS = (
    "score",
    "row",
    "n_words",
    "kept_text",
    "secrets",
    "size",
    "copies",
    "a.b",
)

BENCHMARK_ITEM = random_alpha_text(999, 30)
TEXTS = {
    **{n: random_alpha_text(n, 60) + " idiot moron" * (n % 4 == 0) for n in range(120)},
    200: f"{random_alpha_text(200, 60)} stupid jerk",
    201: random_alpha_text(1, 60),
    202: random_alpha_text(2, 62),
    203: f"{random_alpha_text(203, 60)} {BENCHMARK_ITEM}",
    204: f"{BENCHMARK_ITEM} answer",
    205: f"{random_alpha_text(205, 60)} password=0a1b2c3d4e5f6g7h",
    206: None,
    207: "",
    209: "see https://example.org/docs/HttpClientFactory/v2/overview on 3.14159265358979323846",
    210: f"{random_alpha_text(210, 20)} commit 3f2a9c1e7b5d40869fe1c2d3a4b5968778695a4b",
    None: random_alpha_text(208, 100_000),
}
TOXIC = [*range(0, 120, 4), 200]
COPIES = [3, 201, 202]
CUT = {203: f"{random_alpha_text(203, 60)} "}
MASKED = {205: f"{random_alpha_text(205, 60)} [SECRET]"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (doc_id, text, None, None if text is None else len(text))
        for doc_id, text in TEXTS.items()
    ]
    tables = {
        "documents": with_passthrough_columns(
            create_small_df(spark, [*rows, rows[3]], DOCS_SCHEMA), *PASSTHROUGH_COLUMNS
        ),
        "labels": create_small_df(
            spark, [(n, 1, int(n % 4 == 0)) for n in range(120)], LABELS_SCHEMA
        ),
        "benchmark": create_small_df(
            spark, [(1, BENCHMARK_ITEM)], {"item_id": "long", "text": "string"}
        ),
    }
    path = str(tmp_path_factory.mktemp("corpus"))
    write_tables(spark, path, tables)
    return path


def assert_documents(result, dropped_ids, changed_texts):
    assert result.columns == [*DOCS_SCHEMA, *PASSTHROUGH_COLUMNS]
    assert_passthrough_columns_preserved(result, *PASSTHROUGH_COLUMNS)
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter([*TEXTS, 3]) - Counter(
        dropped_ids
    )
    for row in rows:
        assert row.text == (TEXTS | changed_texts)[row.doc_id]
        assert row.n_chars == (None if row.text is None else len(row.text))


@pytest.mark.parametrize(
    ("name", "dropped", "changed"),
    [
        ("toxicity", TOXIC, {}),
        ("jaccard_join", COPIES, {}),
        ("decontamination", [204], CUT),
        ("secret_scan", [], MASKED),
        ("source_mix", [206, 207], {}),
    ],
)
def test_each_stage_drops_or_modifies_only_expected_documents(
    spark, folder, name, dropped, changed
):
    run_stage = dict(corpus_pipeline.STAGES)[name]
    docs = read_corpus_table(spark, folder, "documents")
    assert_documents(run_stage(spark, docs, folder), dropped, changed)
    assert run_stage(spark, docs.limit(0), folder).collect() == []


def test_mix_sources_resamples_by_source_weight(spark, folder):
    sizes = {"a": 70, "b": 20, "c": 40, None: 10}
    rows = [
        (n, random_alpha_text(n, 10), source, None)
        for source in sizes
        for n in range(sizes[source])
    ]
    docs = with_passthrough_columns(
        create_small_df(spark, [*rows, (None, None, "a", None)], DOCS_SCHEMA),
        *PASSTHROUGH_COLUMNS,
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert_passthrough_columns_preserved(mixed, *PASSTHROUGH_COLUMNS)
    copy_counts = Counter(tuple(row) for row in mixed.select(*DOCS_SCHEMA).collect())
    assert set(copy_counts) <= set(rows) and max(copy_counts.values()) == 2
    assert Counter(row[2] for row in copy_counts.elements()) == {
        "a": 20,
        "b": 40,
        "c": 60,
        None: 20,
    }


def test_pipeline_applies_all_stages_end_to_end(spark, folder):
    dropped_ids = [*TOXIC, *COPIES, 204, 206, 207]
    assert_documents(corpus_pipeline.run(spark, folder), dropped_ids, CUT | MASKED)


def test_cli_writes_final_stage_output(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("only", corpus_pipeline.cut_benchmark_text)]
    )
    corpus_pipeline.main([folder, f"{tmp_path}/prepared"])
    assert_documents(spark.read.parquet(f"{tmp_path}/prepared"), [204], CUT)
