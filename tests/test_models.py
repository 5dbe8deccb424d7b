import statistics
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulsight.functions.vectors import is_valid_vector, normalise_rows
from haulsight.models.anomalies import compute_anomaly_scores
from haulsight.models.cost import CostModel
from haulsight.models.denial import DenialModel
from haulsight.models.fault_codes import FaultCodeModel
from haulsight.models.forecast import forecast_cost
from haulsight.models.segments import FEATURE_COLUMNS, segment_dealers
from haulsight.models.text_vectors import encode, train_text_vectors
from haulsight.plans import models
from haulsight.plans.catalog import QUERIES
from haulsight.search.index import CHUNK_LAYOUT
from haulsight.sources.dataset import Dataset
from haulsight.sources.store import Store
from tests.builders import make_chunk, make_claim, make_table_df
from tests.comparison import assert_rows_equal, collect_rows, run_sql

MODEL_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == models.__name__
]


@pytest.fixture
def data(spark, data_dir):
    return Dataset(spark, data_dir)


def _overwrite_later_rows(service, **overrides):
    is_holdout = F.col("service_date") >= date(2025, 1, 1)
    return service.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def test_denial_model_meets_auc_threshold_on_holdout_claims(data, data_dir, store):
    scores_df = DenialModel().train_and_score(store, data["service_records"])
    holdout_sql = "FROM service_records WHERE service_type = 'WARRANTY' AND service_date >= '2025-01-01'"
    assert_rows_equal(
        scores_df.drop("denial_probability"),
        collect_rows(
            run_sql(
                f"SELECT service_id, service_date, claim_status {holdout_sql}", data_dir
            )
        ),
    )
    scores_pdf = scores_df.toPandas()
    denied, approved = (
        scores_pdf.denial_probability[scores_pdf.claim_status == status].to_numpy()
        for status in ("DENIED", "APPROVED")
    )
    auc = (denied[:, None] > approved).mean()
    assert scores_pdf.denial_probability.between(0, 1).all() and auc >= 0.75
    assert store.snapshot().properties["claim_denial_quality"][
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


def test_cost_model_outperforms_median_baseline(data, data_dir, store):
    scores_pdf = (
        CostModel(data["vehicles"])
        .train_and_score(store, data["service_records"])
        .toPandas()
    )
    priced_claims_sql = "FROM service_records WHERE service_type = 'WARRANTY' AND service_amount > 0 AND service_date"
    median = statistics.median(
        row[0]
        for row in collect_rows(
            run_sql(
                f"SELECT service_amount {priced_claims_sql} < '2025-01-01'", data_dir
            )
        )
    )
    amounts = scores_pdf.service_amount.astype(float)
    assert (
        len(scores_pdf)
        == run_sql(f"{priced_claims_sql} >= '2025-01-01'", data_dir).num_rows
    )
    assert (amounts - scores_pdf.expected_amount).abs().mean() <= 0.7 * (
        amounts - float(median)
    ).abs().mean()


def test_fault_code_model_is_accurate_and_case_insensitive(data, store):
    scores_df = FaultCodeModel().train_and_score(store, data["service_records"])
    labelled_pdf = scores_df.dropna(subset=["fault_code"]).toPandas()
    assert (
        labelled_pdf.fault_code.str.upper() == labelled_pdf.predicted_code
    ).mean() >= 0.65
    uppercase_df = (
        data["service_records"]
        .where("service_date >= '2025-01-01'")
        .withColumn("technician_notes", F.upper("technician_notes"))
    )
    assert_rows_equal(
        FaultCodeModel().score(store, uppercase_df), collect_rows(scores_df)
    )


@pytest.mark.parametrize("kind", ["denial", "cost"])
def test_no_target_leakage_and_saved_model_reproduces_scores(spark, data, store, kind):
    model = DenialModel() if kind == "denial" else CostModel(data["vehicles"])
    overrides = {"claim_status": "DENIED", "customer_pay": "Y", "service_id": 1}
    if kind == "cost":
        overrides["service_amount"] = F.col("service_amount") * 3
    service = data["service_records"]
    expected = collect_rows(
        model.train_and_score(store, service).select(model.prediction)
    )
    assert_rows_equal(
        model.train_and_score(
            store, _overwrite_later_rows(service, **overrides)
        ).select(model.prediction),
        expected,
    )
    rescored_df = model.score(
        Store(spark, store.root), service.where("service_date >= '2025-01-01'")
    )
    assert_rows_equal(rescored_df.select(model.prediction), expected)


@pytest.mark.parametrize("history", [0, 1, 2])
def test_models_handle_empty_or_minimal_training_data(spark, store, history):
    base_claim = make_claim(
        service_date="2024-01-01",
        claim_status="APPROVED",
        fault_code="p1",
        technician_notes="42",
    )
    training_rows = [
        {**base_claim, "service_amount": "50"},
        {**base_claim, "service_amount": "200", "claim_status": "DENIED"},
    ][:history]
    service = make_table_df(
        spark,
        "service_records",
        [
            *training_rows,
            make_claim(
                service_date="2025-01-01", service_amount="9", technician_notes="new"
            ),
        ],
    )
    estimators = (
        DenialModel(),
        CostModel(make_table_df(spark, "vehicles", [])),
        FaultCodeModel(),
    )
    probability, amount, code = (
        model.train_and_score(store, service).first()[model.prediction]
        for model in estimators
    )
    assert (
        0 <= probability <= 1
        and 0 < amount <= 200
        and code == ("P1" if history else None)
    )


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_model_queries_return_finite_values_on_edge_cases(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    numeric_pdf = result_df.select(
        *(column for column, dtype in result_df.dtypes if dtype == "double"), F.lit(0.0)
    ).toPandas()
    assert len(numeric_pdf) > 0 and np.isfinite(numeric_pdf).all(axis=None)


def test_fault_code_model_learns_thousands_of_classes_from_rare_tokens(
    spark, store, any_plans
):
    service = spark.range(6000).selectExpr(
        "id AS service_id",
        "'REPAIR' AS service_type",
        "if(id < 3000, date'2024-01-01', date'2025-01-01') AS service_date",
        "concat('P', id % 3000) AS fault_code",
        "concat('Traced to part', id % 3000, ' by unit', id) AS technician_notes",
    )
    FaultCodeModel().train_and_score(store, service)
    assert store.snapshot().properties["fault_code_quality"] == {
        "coded_rows": 3000,
        "accuracy": 1.0,
    }


def test_cost_model_learns_rare_part_in_high_cardinality_feature(spark, store):
    def make_parts_claim(service_date, parts, amount):
        return make_claim(
            service_date=service_date,
            parts_replaced=parts,
            service_amount=amount,
            fault_code=parts[:2],
        )

    claims = [
        make_parts_claim("2024-01-01", f"part{i % 2500}", "100") for i in range(5000)
    ]
    claims += [make_parts_claim("2024-01-01", "part rare", "5000")]
    claims += [
        make_parts_claim("2025-01-01", "part rare", "1"),
        make_parts_claim("2025-01-01", "part7", "2"),
    ]
    scores_df = CostModel(make_table_df(spark, "vehicles", [])).train_and_score(
        store, make_table_df(spark, "service_records", claims)
    )
    rare_cost, typical_cost = (
        row.expected_amount for row in scores_df.orderBy("service_amount").collect()
    )
    assert rare_cost > 10 * typical_cost


def test_refreshed_embeddings_remain_similar_within_document(spark, data_dir):
    chunks_pdf = (
        models.search_vector_refresh(spark, data_dir).where("has_terms").toPandas()
    )
    vectors = np.stack(chunks_pdf.text_vector)
    doc_ids = pd.factorize(chunks_pdf.relative_path)[0]
    is_changed = chunks_pdf.text_changed.to_numpy()
    pairs = np.nonzero(np.triu(is_changed[:, None] | is_changed, 1))
    cosines = (vectors @ vectors.T)[pairs]
    is_same_doc = (doc_ids[:, None] == doc_ids)[pairs]
    assert (
        np.searchsorted(np.sort(cosines[~is_same_doc]), cosines[is_same_doc]).mean()
        / (~is_same_doc).sum()
        >= 0.85
    )


def test_forecast_outperforms_mean_baseline_without_lookahead(data, store):
    forecast_df = forecast_cost(store, data["service_records"], data["vehicles"])
    metrics = store.snapshot().properties["cost_forecast_quality"]
    assert (
        metrics["forecast_absolute_error"] <= 0.8 * metrics["baseline_absolute_error"]
    )
    history_only_df = forecast_cost(
        store,
        data["service_records"].where("service_date < '2025-01-01'"),
        data["vehicles"],
    )
    assert_rows_equal(
        history_only_df.drop("actual_amount"),
        collect_rows(forecast_df.drop("actual_amount")),
    )


def test_short_history_forecast_uses_mean_including_empty_months(spark, store):
    vehicles = make_table_df(
        spark,
        "vehicles",
        [{"chassis_number": name, "model": name} for name in ("old", "old", "new")],
    )
    claims = [
        ("old", "2024-10-31", "300"),
        ("old", "2025-02-01", "7"),
        ("old", "2026-01-01", "9"),
        ("new", "2025-01-01", "1"),
    ]
    service = make_table_df(
        spark,
        "service_records",
        [
            make_claim(chassis_number=c, service_date=d, service_amount=a)
            for c, d, a in claims
        ],
    )
    expected = [
        ("old", date(2025, month, 1), 7 if month == 2 else 0, 100.0)
        for month in range(1, 13)
    ]
    assert_rows_equal(forecast_cost(store, service, vehicles), expected)


def test_dealer_segments_are_compact_and_features_match_sql(spark, data_dir):
    segments_df = models.dealer_segments(spark, data_dir)
    features_sql = """
        SELECT service_dealer_id, count(*) / any_value(jobs), coalesce(avg(service_amount), 0),
            count(*) FILTER (claim_status = 'DENIED') / count(*)
        FROM (SELECT *, count(*) OVER (PARTITION BY service_dealer_id) AS jobs FROM service_records)
        WHERE service_type = 'WARRANTY' AND service_dealer_id IS NOT NULL GROUP BY 1"""
    assert_rows_equal(
        segments_df.drop("segment"), collect_rows(run_sql(features_sql, data_dir))
    )
    dealers_pdf = segments_df.toPandas()
    z_scores = (
        dealers_pdf[list(FEATURE_COLUMNS)] - dealers_pdf[list(FEATURE_COLUMNS)].mean()
    ) / dealers_pdf[list(FEATURE_COLUMNS)].std()
    assigned_sq_dist = (
        (z_scores - z_scores.groupby(dealers_pdf.segment).transform("mean")) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        (
            (
                z_scores.to_numpy()[:, None]
                - z_scores.groupby(dealers_pdf.segment).mean().to_numpy()
            )
            ** 2
        )
        .sum(axis=2)
        .min(axis=1)
    )
    assert set(dealers_pdf.segment) == {0, 1, 2, 3}
    assert (
        assigned_sq_dist <= nearest_sq_dist + 1e-9
    ).mean() >= 0.95 and assigned_sq_dist.sum() <= 0.6 * (
        z_scores**2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    "amounts, sizes", [([], []), (["1", "1"], [2]), (["1", "1", "5"], [1, 2])]
)
def test_dealers_with_identical_features_share_segment(spark, amounts, sizes):
    service = make_table_df(
        spark,
        "service_records",
        [
            make_claim(service_dealer_id=str(n), service_amount=a)
            for n, a in enumerate(amounts)
        ],
    )
    assert_rows_equal(
        segment_dealers(service).groupBy("segment").count().drop("segment"), zip(sizes)
    )


def test_chunks_from_same_document_have_similar_embeddings(spark, data_dir):
    chunks_pdf = (
        models.chunk_vectors_learned(spark, data_dir).where("has_terms").toPandas()
    )
    vectors = np.stack(chunks_pdf.text_vector)
    doc_ids = pd.factorize(chunks_pdf.relative_path)[0]
    assert vectors.shape[1] == 32 and np.allclose(
        np.linalg.norm(vectors, axis=1), 1, atol=1e-5
    )
    pairs = np.triu_indices(len(vectors), 1)
    cosines = (vectors @ vectors.T)[pairs]
    is_same_doc = (doc_ids[:, None] == doc_ids)[pairs]
    assert (
        np.searchsorted(np.sort(cosines[~is_same_doc]), cosines[is_same_doc]).mean()
        / (~is_same_doc).sum()
        >= 0.9
    )


def test_saved_model_encodes_new_text(spark, store):
    texts = ["Pump valve", "pump VALVE", "brake", "?!"]
    chunks_df = make_table_df(
        spark,
        "library_chunks",
        [make_chunk("a.pdf", i, text) for i, text in enumerate(texts)],
    )
    embedded_rows = (
        train_text_vectors(store, chunks_df, CHUNK_LAYOUT.key, "chunk_text")
        .orderBy("chunk_index")
        .collect()
    )
    assert [row.has_terms for row in embedded_rows] == [True, True, True, False]
    assert (
        embedded_rows[0].text_vector == embedded_rows[1].text_vector
        and embedded_rows[3].text_vector is None
    )
    queries_df = spark.createDataFrame(
        [("valve pump",), ("unheard",), (None,)], "text string"
    )
    known_vector, oov_vector, null_vector = (
        row[0] for row in queries_df.select(encode(store.snapshot(), "text")).collect()
    )
    assert (
        known_vector == embedded_rows[0].text_vector
        and np.linalg.norm(oov_vector) == pytest.approx(1)
        and null_vector is None
    )


def test_learned_hybrid_search_returns_relevant_chunks(spark, data, data_dir):
    hits_df = models.search_learned_hybrid(spark, data_dir).where(
        "lexical_rank IS NOT NULL"
    )
    # This search does not use the tables' precomputed embeddings, so they are an independent measure of relevance.
    eval_pdf = (
        hits_df.join(
            data["search_queries"].selectExpr("query_id", "embedding AS asked"),
            "query_id",
        )
        .join(data["library_chunks"], list(CHUNK_LAYOUT.key))
        .where(is_valid_vector("asked") & is_valid_vector("embedding"))
        .toPandas()
    )
    query_vectors, hit_vectors = (
        normalise_rows(np.stack(eval_pdf[name])) for name in ("asked", "embedding")
    )
    assert eval_pdf.vector_rank.notna().mean() > 0.9
    assert (query_vectors * hit_vectors).sum(axis=1).mean() > (
        query_vectors @ hit_vectors.T
    ).mean() + 0.3


def test_injected_anomalies_get_highest_scores(spark):
    def make_baseline_claim(i, **overrides):
        id_fields = {
            "service_dealer_id": f"D{i % 3}",
            "technician_id": f"T{i % 3}",
            "chassis_number": f"C{i}",
        }
        repair_fields = {
            "fault_code": "P1",
            "parts_replaced": "pump",
            "technician_notes": f"note {i}",
            "service_date": "2024-06-01",
        }
        return make_claim(
            **{
                "service_id": i,
                "service_amount": str(500 + i),
                **id_fields,
                **repair_fields,
                **overrides,
            }
        )

    anomalies = {
        "amount": [make_baseline_claim(100, service_amount="9000")],
        "parts": [make_baseline_claim(101, parts_replaced="pump, seat, radio")],
        "notes": [
            make_baseline_claim(i, technician_notes="Same  words")
            for i in (102, 105, 108)
        ],
        "timing": [make_baseline_claim(103)],
        "billing": [make_baseline_claim(104), make_baseline_claim(104, service_id=107)],
    }
    service = make_table_df(
        spark,
        "service_records",
        [
            *map(make_baseline_claim, range(100)),
            *(row for rows in anomalies.values() for row in rows),
        ],
    )
    sales = make_table_df(
        spark, "vehicle_sales", [{"chassis_number": "C103", "sale_date": "2024-07-01"}]
    )
    scores = compute_anomaly_scores(
        service,
        make_table_df(spark, "vehicles", []),
        sales,
        make_table_df(spark, "technicians", []),
    ).collect()
    assert len(scores) == 108
    flagged = {row.service_id: row.reasons for row in scores if row.anomaly_score > 0.1}
    assert flagged == {
        row["service_id"]: [reason]
        for reason, rows in anomalies.items()
        for row in rows
    }
