import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulsight.llm.mixing import MixConfig, mix_sources, compute_source_weights
from haulsight.llm.queries import source_mix
from tests.comparison import assert_rows_equal, get_query_plan
from tests.llm.corpus import (
    make_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_TOTALS = {"web": 900_000, "books": 90_000, "code": 10_000}


def compute_entropy(weights) -> float:
    return -sum(weight * math.log(weight) for weight in weights)


def collect_source_weights(spark, config: MixConfig) -> dict:
    totals_df = make_df(spark, SOURCE_TOTALS.items(), "source string, tokens bigint")
    return {
        row.source: row for row in compute_source_weights(totals_df, config).collect()
    }


@pytest.mark.parametrize("target", [0, 0.4, 1])
def test_exponent_achieves_target_entropy(spark, target):
    weight_rows = collect_source_weights(
        spark, MixConfig(target_entropy=target, max_epochs=100)
    ).values()
    natural_entropy = compute_entropy([0.9, 0.09, 0.01])
    assert compute_entropy(row.weight for row in weight_rows) == pytest.approx(
        natural_entropy + target * (math.log(3) - natural_entropy), abs=1e-6
    )
    for row in weight_rows:
        assert row.weight == pytest.approx(
            row.tokens**row.exponent
            / sum(n**row.exponent for n in SOURCE_TOTALS.values())
        )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    assert (
        collect_source_weights(spark, MixConfig(target_entropy=1, max_epochs=3))[
            "code"
        ].budget
        == 30_000
    )
    with pytest.raises(ValueError, match="epochs"):
        collect_source_weights(spark, MixConfig(max_epochs=2, budget_tokens=3_000_000))


def test_mix_meets_budgets_and_interleaves_evenly_regardless_of_partitioning(
    spark, any_plans
):
    docs_df = make_df(
        spark,
        [
            (n, generate_text(n, 5 + n % 20), "big" if n % 10 else "small")
            for n in range(1500)
        ],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    config = MixConfig(target_entropy=0.8, block_documents=16)
    mix_df = mix_sources(docs_df, config)
    sampled_rows = sorted(mix_df.collect(), key=lambda row: row.position)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(mix_df))
    assert (
        0 <= sampled_rows[0].position
        and sampled_rows[-1].position <= 1
        and len({row.position for row in sampled_rows}) == len(sampled_rows)
    )
    token_budget = sum(5 + n % 20 for n in range(1500))
    for source in ("big", "small"):
        source_rows = [row for row in sampled_rows if row.source == source]
        assert (
            abs(
                sum(row.n_tokens for row in source_rows)
                - source_rows[0].weight * token_budget
            )
            <= 13
        )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )
        assert sum(row.position < 0.5 for row in source_rows) == pytest.approx(
            len(source_rows) / 2, rel=0.1
        )
    small_source_rows = [row for row in sampled_rows if row.source == "small"]
    assert (
        set(Counter(row.doc_id for row in small_source_rows).values()) <= {3, 4}
        and len({row.doc_id for row in small_source_rows}) == 150
    )
    assert [row.doc_id for row in small_source_rows if row.epoch == 0] != [
        row.doc_id for row in small_source_rows if row.epoch == 1
    ]
    assert_rows_equal(mix_sources(docs_df.repartition(7), config), sampled_rows)


def test_proportional_weights_sample_each_edge_case_row_once(spark):
    docs = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x y", "a"),
        (3, generate_text(3, 100_000), None),
    ] + [(4, "z", "b")] * 2
    docs_df = add_conflicting_columns(
        make_df(spark, [*docs, (5, " ", "no tokens")], SOURCE_DOCUMENTS_SCHEMA)
    )
    mix_df = mix_sources(docs_df, MixConfig(target_entropy=0)).select(
        "doc_id", "text", "source", "n_tokens", "epoch", "lot"
    )
    assert_rows_equal(
        mix_df, [(*row, len((row[1] or "").split()), 0, "mine") for row in docs]
    )


def test_handles_custom_token_counts_and_empty_table(spark):
    docs_df = make_df(spark, [(1, "x", "a"), (3, "y", "b")], SOURCE_DOCUMENTS_SCHEMA)
    mix_df = mix_sources(
        docs_df,
        MixConfig(target_entropy=1, budget_tokens=60),
        tokens=F.col("doc_id") * 10,
    )
    assert_rows_equal(
        mix_df.select("doc_id", "epoch"), [(1, 0), (1, 1), (1, 2), (3, 0)]
    )
    assert mix_sources(docs_df.limit(0)).count() == 0


def test_sample_mix_token_count_matches_corpus_size(spark, data_dir):
    total_words = sum(
        len(row["text"].split()) for row in read_sample_rows(data_dir, "documents")
    )
    assert source_mix(spark, data_dir).agg(F.sum("n_tokens")).first()[
        0
    ] == pytest.approx(total_words, rel=0.02)
