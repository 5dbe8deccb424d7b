"""Convert group conversations into training examples, one from each participant's perspective.

In a participant's example, their own turns take the assistant role and are included in the loss. Other participants
appear as named users, so every turn of a conversation is a training target exactly once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulsight.llm.rows import clean_text
from haulsight.operators.joins import skew_join
from haulsight.operators.windows import with_preceding_sum
from haulsight.session import materialize

SYSTEM_ROLE = "system"

_EXAMPLE_SCHEMA = (
    "part bigint, perspective string, text string, "
    "messages array<struct<role: string, name: string, start: int, end: int>>, "
    "loss_spans array<struct<start: int, end: int>>"
)

# Added to each turn's length when splitting a conversation, so that empty turns also count towards the part size.
_TURN_OVERHEAD = 32
_BATCH_CHARACTERS = 4 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, ChatML by default. The loss includes `stop` after an assistant turn, but never `gap`."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name={name}\n"
    assistant: str = "<|im_start|>assistant\n"
    stop: str = "<|im_end|>"
    gap: str = "\n"
    nameless: str = "unknown"

    def render(self, turns: Sequence[tuple[str | None, str]], perspective: str) -> dict:
        """Render `(speaker, text)` turns as one example, with `perspective` as the assistant."""
        segments = []
        messages = []
        loss_spans = []
        offset = 0
        for speaker, text in turns:
            if speaker == perspective:
                role, prefix = "assistant", self.assistant
            elif speaker == SYSTEM_ROLE:
                role, prefix = "system", self.system
            else:
                role = "user"
                prefix = self.user.format(
                    name="_".join((speaker or "").split()) or self.nameless
                )
            start = offset + len(prefix)
            end = start + len(text)
            segments += [prefix, text, self.stop, self.gap]
            messages.append((role, speaker, start, end))
            if role == "assistant":
                loss_spans.append((start, end + len(self.stop)))
            offset = end + len(self.stop) + len(self.gap)
        return {
            "perspective": perspective,
            "text": "".join(segments),
            "messages": messages,
            "loss_spans": loss_spans,
        }


def build_chat_examples(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_characters: int = 1 << 18,
) -> DataFrame:
    """Build one example per participant of each conversation in `turns(conv_id, turn, text)`.

    The output columns are `conv_id`, `part`, `perspective`, the rendered `text`, its `messages` as
    `(role, name, start, end)` and the loss mask as `loss_spans`. Offsets are zero-based code points, and `end` is
    exclusive. Turn text is not escaped and may contain template markers, so parse examples by their offsets.

    Conversations longer than `part_characters` are split at turn boundaries into parts of about that length, each
    rendered for its own speakers. No turn is truncated or dropped, and no task holds more than one part of a
    conversation at a time.

    Turns are ordered by `turn` (nulls last), then by speaker and text, and are deduplicated. Null text is treated as
    empty. The `system` speaker keeps the system role and a null speaker is an anonymous user; neither gets an example.
    Turns with a null `conv_id` are dropped. Other columns are ignored.
    """
    order = ["is_unnumbered", "turn", "speaker", "text"]
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        clean_text().alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct(*order)))
    parts = (
        _with_part_index(turns, order, part_characters)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(_EXAMPLE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for conv_id, part, speakers, texts in zip(*batch.columns):
                part_turns = list(zip(speakers.as_py(), texts.as_py()))
                for perspective in sorted(
                    {name for name, _ in part_turns} - {None, SYSTEM_ROLE}
                ):
                    yield {
                        "conv_id": conv_id.as_py(),
                        "part": part.as_py(),
                        **template.render(part_turns, perspective),
                    }

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_characters = [], 0
        for example in iter_examples(batches):
            buffer.append(example)
            buffered_characters += len(example["text"])
            if buffered_characters >= _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_characters = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return parts.select("conv_id", "part", "turns.speaker", "turns.text").mapInArrow(
        render_batches, schema
    )


def _with_part_index(
    turns: DataFrame, order: Sequence[str], part_characters: int
) -> DataFrame:
    """Add each turn's `part` index. The costly running total is computed only for conversations that need splitting."""
    turn_size = F.length("text").cast("bigint") + _TURN_OVERHEAD
    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .agg(F.sum(turn_size).alias("size"))
        .where(F.col("size") > part_characters)
        .drop("size")
    )
    default_part = F.lit(0).cast("bigint")
    if long_conv_ids.isEmpty():
        return turns.withColumn("part", default_part)
    split_turns = with_preceding_sum(
        skew_join(turns, long_conv_ids, ["conv_id"], "left_semi").distinct(),
        ["conv_id"],
        order,
        turn_size,
        "part",
    )
    split_turns = split_turns.withColumn(
        "part", F.floor(F.col("part") / part_characters)
    )
    return (
        skew_join(turns, long_conv_ids, ["conv_id"], "left_anti")
        .withColumn("part", default_part)
        .unionByName(split_turns)
    )
