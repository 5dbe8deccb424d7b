import pytest

import corpus_pipeline
from haulsight.llm.queries import read_table
from haulsight.session import materialize
from tests.llm.corpus import (
    replace_words,
    make_df,
    read_sample_rows,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_removes_only_its_target_documents(spark, data_dir):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    valid_texts = (
        texts_by_id[row["doc_id"]]
        for row in read_sample_rows(data_dir, "labels")
        if row["quality"] and not row["toxic"]
    )
    # Reversing the word order preserves a text's style while removing any benchmark overlap.
    clean_texts = [
        " ".join(text.split()[::-1])
        for text in dict.fromkeys(valid_texts)
        if 150 < len(text.split()) < 400
    ]
    # These defects are synthetic, one for each filtering stage.
    bad_text_by_stage = {
        "quality": clean_texts[1].replace(" ", "$$$ "),
        "toxicity": f"{clean_texts[2]} idiot moron loser stupid scum",
        "near_duplicates": replace_words(clean_texts[0], [40]),
        "decontamination": f"{clean_texts[3]} {read_sample_rows(data_dir, 'benchmark')[0]['text']}",
    }
    rows = [(1, clean_texts[0], "en", "a", 0), (None, clean_texts[4], None, None, None)]
    rows += [(2, None, "en", "a", 0), (3, "", "en", "a", 0)]
    rows += [
        (10 + n, text, "en", "a", 0)
        for n, text in enumerate(bad_text_by_stage.values())
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    )
    expected = {clean_texts[0], clean_texts[4], *bad_text_by_stage.values()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        expected.remove(bad_text_by_stage[name])
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and {row.text for row in filtered_df.collect() if row.text} == expected
        )
        docs_df = filtered_df
    assert docs_df.where("doc_id = 1").count() == 1
    assert {
        row.text
        for row in corpus_pipeline.mix_to_weights(spark, docs_df, data_dir).collect()
        if row.text
    } == expected


def test_runs_end_to_end_on_sample_corpus(spark, small_dir):
    mix_df = corpus_pipeline.run(spark, small_dir)
    docs_df = read_table(spark, small_dir, "documents")
    assert mix_df.columns == [
        *docs_df.columns,
        "n_tokens",
        "weight",
        "epoch",
        "position",
    ]
    sampled_texts = {row.doc_id: row.text for row in mix_df.collect()}
    assert (
        len(set(sampled_texts.values()))
        == len(sampled_texts)
        > len(read_sample_rows(small_dir, "documents")) / 2
    )
    assert not any(
        row["doc_id"] in sampled_texts
        for row in read_sample_rows(small_dir, "labels")
        if not row["quality"]
    )


@pytest.fixture
def no_rows_dir(spark, tmp_path) -> str:
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id bigint, quality int, toxic int",
    }
    for name, schema in {**schemas, "benchmark": "item_id bigint, text string"}.items():
        make_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_empty_tables_produce_empty_mix(spark, no_rows_dir):
    assert corpus_pipeline.run(spark, no_rows_dir).count() == 0
