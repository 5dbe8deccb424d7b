"""Substring join that uses Aho-Corasick to scan each text once instead of once per phrase."""

from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from haulsight.operators.blocks import match_in_blocks


def find_phrases(
    texts: DataFrame, text_col: str, phrases: DataFrame, phrase_col: str
) -> DataFrame:
    """Return one row per row of `texts` and distinct phrase that is an exact substring of its `text_col`.

    The result contains `phrase_col` and all columns of `texts` except `text_col`; those columns must uniquely
    identify a row of `texts`. Nulls never match, and the empty phrase matches every text.
    """
    key_fields = [
        StructField(field.name, field.dataType)
        for field in texts.schema
        if field.name != text_col
    ]

    def build_block_matcher(phrase_block: pa.Table) -> Callable[[pa.Table], pa.Table]:
        match_phrases = _build_phrase_matcher(phrase_block[phrase_col].to_pylist())

        def match_block(block: pa.Table) -> pa.Table:
            matches = pa.array(
                [match_phrases(text) for text in block[text_col].to_pylist()],
                pa.list_(pa.string()),
            )
            matched_keys = block.drop_columns(text_col).take(
                matches.value_parent_indices()
            )
            return pa.table(
                [*matched_keys.columns, matches.flatten()],
                [*matched_keys.column_names, phrase_col],
            )

        return match_block

    distinct_phrases = phrases.select(phrase_col).dropna().distinct()
    schema = StructType([*key_fields, StructField(phrase_col, StringType())])
    return match_in_blocks(
        texts.dropna(subset=[text_col]), distinct_phrases, build_block_matcher, schema
    )


def _build_phrase_matcher(phrases: list[str]) -> Callable[[str], list[str]]:
    empty_phrase_matches = [""] if "" in phrases else []
    automaton = ahocorasick.Automaton()
    for phrase in filter(None, phrases):
        automaton.add_word(phrase, phrase)
    if not len(automaton):
        return lambda text: empty_phrase_matches
    automaton.make_automaton()
    return lambda text: empty_phrase_matches + sorted(
        {phrase for _, phrase in automaton.iter(text)}
    )
