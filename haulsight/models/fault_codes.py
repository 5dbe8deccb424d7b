"""Fault code classification from technician notes."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulsight.functions.arrays import group_indices_by_value
from haulsight.functions.text import extract_distinct_terms
from haulsight.models.supervised import Metrics, ServiceModel
from haulsight.operators.blocks import match_in_blocks
from haulsight.operators.joins import skew_join
from haulsight.operators.sizing import repartition_small_scan
from haulsight.session import materialize
from haulsight.sources.store import Snapshot, Transaction
from haulsight.warranty.records import REPAIR, WARRANTY, filter_not_null

COUNTS_TABLE = "fault_code_counts"
SMOOTHING = 0.3

# Sentinel token added to every note, so its count is the number of notes per fault code.
_CLASS_PRIOR_TOKEN = ""


class FaultCodeModel(ServiceModel):
    """Naive Bayes on a note's distinct words. Numeric tokens are excluded because they are readings, not symptoms.

    The model is stored as a `(code, word, count)` table, so there is no limit on class count or vocabulary size.
    """

    name = "fault_code"
    prediction = "predicted_code"
    reported_columns = ("service_id", "service_date", "fault_code")

    def examples(self, service_df: DataFrame) -> DataFrame:
        notes_df = service_df.where(
            F.col("service_type").isin(WARRANTY, REPAIR)
            & (F.col("technician_notes") != "")
        )
        notes_df = repartition_small_scan(
            filter_not_null(notes_df, "service_date").select(
                *self.reported_columns, "technician_notes"
            )
        )
        words = F.filter(
            extract_distinct_terms("technician_notes"),
            lambda term: term.rlike(r"\p{L}"),
        )
        return notes_df.select(
            *self.reported_columns,
            F.array_prepend(words, _CLASS_PRIOR_TOKEN).alias("words")
        )

    def train(self, txn: Transaction, examples_df: DataFrame) -> None:
        code_words_df = filter_not_null(examples_df, "fault_code").select(
            F.upper("fault_code"), F.explode_outer("words")
        )
        txn.replace(
            COUNTS_TABLE,
            code_words_df.toDF("code", "word").groupBy("code", "word").count(),
        )

    def predict(self, snapshot: Snapshot, examples_df: DataFrame) -> DataFrame:
        """Score each distinct note's in-vocabulary words against blocks of codes. Ties go to the lowest code."""
        counts_df = snapshot.read(COUNTS_TABLE)
        vocabulary_df = materialize(counts_df.select("word").distinct())
        hashed_df = materialize(
            examples_df.withColumn("note", F.md5(F.array_join("words", " ")))
        )
        note_words_df = hashed_df.dropDuplicates(["note"]).select(
            "note", F.explode("words").alias("word")
        )
        notes_df = skew_join(
            note_words_df, vocabulary_df, ["word"], "left_semi"
        ).groupBy("note")
        notes_df = notes_df.agg(F.sort_array(F.collect_list("word")).alias("words"))

        is_prior = F.col("word") == _CLASS_PRIOR_TOKEN
        count = F.col("count")
        weight = F.when(is_prior, F.log(count)).otherwise(F.log1p(count / SMOOTHING))
        codes_df = counts_df.groupBy("code").agg(
            F.log(
                F.sum(F.when(is_prior, 0).otherwise(count)) / SMOOTHING
                + vocabulary_df.count()
            ).alias("word_cost"),
            F.collect_list(F.struct("word", weight.alias("weight"))).alias("weights"),
        )
        schema = StructType.fromDDL("note string, code string, score double")
        best_code = F.min(F.struct(-F.round("score", 9), "code"))["code"].alias(
            self.prediction
        )
        predictions_df = (
            match_in_blocks(
                notes_df, materialize(codes_df), _build_code_matcher, schema
            )
            .groupBy("note")
            .agg(best_code)
        )
        return skew_join(hashed_df, predictions_df, ["note"], "left")

    def quality(self, scores_df: DataFrame) -> Metrics:
        is_correct = (
            F.upper("fault_code").eqNullSafe(F.col(self.prediction)).cast("double")
        )
        return (
            filter_not_null(scores_df, "fault_code")
            .agg(F.count("*").alias("coded_rows"), F.avg(is_correct).alias("accuracy"))
            .first()
            .asDict()
        )


def _build_code_matcher(codes: pa.Table) -> Callable[[pa.Table], pa.Table]:
    """Build a matcher that returns each note's most likely code within a block of codes, with its log score."""
    weight_lists = codes["weights"].combine_chunks()
    code_indices = pc.list_parent_indices(weight_lists).to_numpy()
    entries = pa.Table.from_struct_array(weight_lists.flatten())
    weights = entries["weight"].to_numpy()
    inverted_index = {
        word: (code_indices[idx], weights[idx])
        for word, idx in group_indices_by_value(entries["word"]).items()
    }
    word_costs = codes["word_cost"].to_numpy()
    code_order = pc.sort_indices(codes["code"]).to_numpy()

    def classify_note(words: list[str]) -> tuple[int, float]:
        scores = (1 - len(words)) * word_costs
        for matching_indices, word_weights in filter(
            None, map(inverted_index.get, words)
        ):
            scores[matching_indices] += word_weights
        best_index = code_order[scores[code_order].argmax()]
        return best_index, scores[best_index]

    def match(notes: pa.Table) -> pa.Table:
        best_indices, scores = zip(*map(classify_note, notes["words"].to_pylist()))
        return pa.table(
            {
                "note": notes["note"],
                "code": codes["code"].take(list(best_indices)),
                "score": scores,
            }
        )

    return match
