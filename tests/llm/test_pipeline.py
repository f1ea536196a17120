import pytest

import corpus_pipeline
from tests.llm.support import (
    encode_with_reference_tokenizer,
    generate_words,
    with_conflicting_columns,
)
from tests.support import table


def write_test_data_set(folder, rows):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    documents_df = table(
        schema, [(doc_id, text, None, "web", None) for doc_id, text in rows]
    )
    with_conflicting_columns(documents_df).write.parquet(
        (folder / "documents.parquet").path
    )
    benchmark_df = table(
        "item_id bigint, text string",
        [(1, " ".join(generate_words(99, 20))), (None, None)],
    )
    benchmark_df.write.parquet((folder / "benchmark.parquet").path)
    return folder.path


def test_each_stage_drops_expected_rows(spark, folder):
    clean_rows = [(n, " ".join(generate_words(n, 200))) for n in range(5)] + [
        (None, " ".join(generate_words(7, 20_000)))
    ]
    low_quality_rows = [
        (10, None),
        (11, ""),
        (12, "spam " * 100),
        (13, " | ".join(generate_words(13, 200))),
    ]
    duplicate_rows = [
        clean_rows[0],
        (20, clean_rows[1][1].upper()),
        (21, clean_rows[2][1] + " and more"),
    ]
    contaminated_rows = [
        (30, " ".join(generate_words(30, 100) + generate_words(99, 20)[5:15]))
    ]
    data_dir = write_test_data_set(
        folder, clean_rows + low_quality_rows + duplicate_rows + contaminated_rows
    )
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, row_counts = documents_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        stage(spark, documents_df, data_dir).write.parquet((folder / name).path)
        documents_df = spark.read.parquet((folder / name).path)
        row_counts.append(documents_df.count())
    assert row_counts == [10, 7, 6, 6]
    actual = {row.doc_id: (row.ids, row.text) for row in documents_df.collect()}
    assert actual == {
        doc_id: (encode_with_reference_tokenizer(text), text)
        for doc_id, text in clean_rows
    }


@pytest.mark.parametrize("n_rows", [0, 2])
def test_pipeline_runs_end_to_end(spark, folder, n_rows):
    rows = [(n, " ".join(generate_words(n, 80))) for n in range(n_rows)]
    result_df = corpus_pipeline.run(spark, write_test_data_set(folder, rows * 2))
    assert sorted(result_df.select("doc_id", "text").collect()) == rows
