import pytest
from pyspark.sql import functions as F

from haulsight.llm.quality import fit_quality
from haulsight.llm.queries import is_held_out, quality_scores, read_table
from haulsight.llm.urls import extract_host, extract_path
from tests.llm.corpus import (
    collect_by_key,
    make_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

PAGES = "doc_id bigint, text string, url string"
LABELS = "doc_id bigint, quality int"
BORDERLINE_TEXT = "BUY now $$ " + generate_text("doubtful", 12)


def generate_low_quality_text(seed: int) -> str:
    return generate_text(seed, 30).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def web(spark):
    """Return a synthetic web corpus and a quality model fitted on it.

    The corpus has high- and low-quality hosts, a mixed host with one path of each kind, and two
    sparse hosts with at most one document besides the borderline text.
    """
    docs = [(n, generate_text(n), f"http://good{n % 3}.test/a") for n in range(90)]
    docs += [
        (n, generate_low_quality_text(n), f"http://bad{n % 3}.test/a")
        for n in range(100, 190)
    ]
    docs += [(n, generate_text(n), "http://mixed.test/news") for n in range(200, 230)]
    docs += [
        (n, generate_low_quality_text(n), "http://mixed.test/shop")
        for n in range(300, 330)
    ]
    labels = [(n, int(text.islower())) for n, text, _ in docs[::2]]
    urls = [
        "good0.test/a",
        "bad0.test/a",
        "mixed.test/news",
        "mixed.test/shop",
        "tiny.test/a",
        "alone.test/a",
    ]
    docs += [(400 + n, BORDERLINE_TEXT, f"http://{url}") for n, url in enumerate(urls)]
    docs += [(410, generate_low_quality_text(1), "http://tiny.test/a")]
    labels += [(400, 1), (401, 0), (402, 1), (403, 0), (None, 1), (500, None)]
    docs += [
        (500, None, None),
        (501, "", "no url"),
        (None, generate_text(5), None),
        (502, generate_text(6, 100_000), None),
        docs[0],
    ]
    docs_df = add_conflicting_columns(make_df(spark, docs, PAGES))
    return docs_df, fit_quality(
        docs_df,
        make_df(spark, labels, LABELS),
        extract_host("url"),
        extract_path("url"),
    )


def test_site_priors_decide_borderline_text_and_sparse_sites_shrink_to_corpus_rate(
    web, any_plans
):
    docs_df, model = web
    predictions = collect_by_key(model.classify(docs_df))
    assert [predictions[n].keep for n in range(400, 404)] == [True, False, True, False]
    assert len({predictions[n].text_score for n in range(400, 406)}) == 1
    assert (
        predictions[401].host_prior
        < predictions[404].host_prior
        < predictions[405].host_prior
    )
    assert predictions[405].path_prior == pytest.approx(model.corpus_rate)
    assert predictions[402].host_prior == pytest.approx(predictions[403].host_prior)


def test_priors_match_leave_one_out_reference(web):
    docs_df, model = web
    predictions = model.classify(docs_df).where("url LIKE '%mixed%'").collect()
    odds_ratio = (
        model.classifier.base_rate
        / (1 - model.classifier.base_rate)
        * (1 - model.corpus_rate)
        / model.corpus_rate
    )
    adjusted_scores = {
        row: odds_ratio
        * row.text_score
        / (odds_ratio * row.text_score + 1 - row.text_score)
        for row in predictions
    }
    for row in predictions[::7]:
        host_scores = [
            score for other, score in adjusted_scores.items() if other != row
        ]
        path_scores = [
            score
            for other, score in adjusted_scores.items()
            if other != row and other.url == row.url
        ]
        host_prior = (sum(host_scores) + model.host_strength * model.corpus_rate) / (
            len(host_scores) + model.host_strength
        )
        path_prior = (sum(path_scores) + model.path_strength * host_prior) / (
            len(path_scores) + model.path_strength
        )
        assert (row.host_prior, row.path_prior) == pytest.approx(
            (host_prior, path_prior)
        )


def test_confident_text_score_overrides_site_prior(spark, web):
    new_docs = [
        (1, generate_text("new", 200), "http://bad0.test/b"),
        (2, generate_low_quality_text(999), "http://good0.test/b"),
        (3, generate_text(3), "x://y"),
    ]
    assert [
        row.doc_id
        for row in web[1]
        .drop_poor(make_df(spark, new_docs, PAGES))
        .orderBy("doc_id")
        .collect()
    ] == [1, 3]


def test_edge_case_rows_are_scored_and_filtering_preserves_columns(web):
    docs_df, model = web
    predictions = model.classify(docs_df).collect()
    filtered_df = model.drop_poor(docs_df)
    assert len(predictions) == docs_df.count() and all(
        0 <= row.quality <= 1 for row in predictions
    )
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.exceptAll(docs_df).isEmpty()
    )
    assert filtered_df.count() == sum(row.keep for row in predictions)


def test_model_fitted_on_empty_data_keeps_all_documents(spark):
    model = fit_quality(
        make_df(spark, [], PAGES),
        make_df(spark, [], LABELS),
        extract_host("url"),
        extract_path("url"),
    )
    assert model.classify(make_df(spark, [], PAGES)).count() == 0
    assert model.classify(make_df(spark, [(1, "text", None)], PAGES)).select(
        "quality", "keep"
    ).collect() == [(0.5, True)]


def test_classifies_held_out_sample_documents_accurately(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predictions = collect_by_key(
        fit_quality(
            docs_df, labels_df.where(~is_held_out()), F.col("source"), F.col("lang")
        ).classify(docs_df)
    )
    is_correct = [
        predictions[label.doc_id].keep == label.quality
        for label in labels_df.where(is_held_out()).collect()
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_scores_query_scores_every_document(spark, small_dir):
    predictions = collect_by_key(quality_scores(spark, small_dir))
    assert predictions.keys() == {
        row["doc_id"] for row in read_sample_rows(small_dir, "documents")
    }
