"""Chat formatting by prefix-target expansion: one training example per assistant turn."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from claimbook.llm.frames import spread, text_or_empty
from claimbook.operators.columns import alias_columns

ASSISTANT_ROLE = "assistant"
TURNS_PER_TASK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening`` role ``separator`` text ``closing``.

    Within roles and texts, these three delimiters and the ``reserved`` strings are escaped by
    inserting a backslash after their first character. If backslashes are already present there, one
    more is added, so escaping is always reversible and leaves all other text unchanged.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "Control strings need two characters or more, no backslash, "
                "and a first character that stands nowhere else in any of them."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    @property
    def _control_start(self) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, self._control_start, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, rf"({self._control_start})\\", "$1")

    def render(self, turn: Column) -> Column:
        """Render a turn whose role and text are already escaped."""
        return concat(
            lit(self.opening),
            turn.role,
            lit(self.separator),
            turn.text,
            lit(self.closing),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into unescaped (role, text) turns."""

        def parse_turn(rendered: Column) -> Column:
            role = substr(
                substring_index(rendered, self.separator, 1), lit(len(self.opening) + 1)
            )
            text = split_part(rendered, lit(self.separator), lit(2))
            return struct(
                *alias_columns(role=self.unescape(role), text=self.unescape(text))
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """Expand ``turns`` (conv_id, turn, role, text) into (conv_id, n_turns, text, loss_start, loss_end, is_whole).

    Each assistant turn ends one example, with all earlier turns as context. The loss mask covers only
    that reply: the code points from ``loss_start`` up to ``loss_end``. A conversation that ends on
    another role gets an extra example with an empty mask, so exactly one example has ``is_whole`` set.

    Rows are ordered by turn (nulls last), then by role and text. Duplicates are kept. A null role or text
    is treated as empty, rows with a null conv_id form one conversation, and other columns are ignored.

    The longest example holds its whole conversation, which must therefore fit in one row. Output size
    is quadratic in the turn count, so each additional chunk of ``turns_per_task`` goes to another task.
    """
    escaped = {name: template.escape(text_or_empty(name)) for name in ("role", "text")}
    turn = struct(isnull("turn").alias("unnumbered"), "turn", *alias_columns(**escaped))
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    chunk_start = col("first")
    n_turns = col("n_turns")
    total_turns = col("total")
    chunks = (
        conversations.withColumn("total", size("turns"))
        .withColumn(
            "first", explode(sequence(lit(1), total_turns, lit(turns_per_task)))
        )
        .withColumn("turns", F.slice("turns", 1, chunk_start + turns_per_task - 1))
    )
    chunks = chunks.filter(chunk_start == 1).union(
        spread(chunks.filter(chunk_start > 1), "conv_id", "first")
    )

    last_turn = element_at("turns", n_turns)
    prefixes = (
        chunks.withColumn("n_turns", explode(sequence(chunk_start, size("turns"))))
        .filter((last_turn.role == ASSISTANT_ROLE) | (n_turns == total_turns))
        .withColumn(
            "text",
            array_join(transform(F.slice("turns", 1, n_turns), template.render), ""),
        )
    )
    loss_end = length("text") - len(template.closing)
    loss_start = loss_end - when(
        last_turn.role == ASSISTANT_ROLE, length(last_turn.text)
    ).otherwise(0)
    return prefixes.select(
        "conv_id",
        "n_turns",
        "text",
        *alias_columns(
            loss_start=loss_start, loss_end=loss_end, is_whole=n_turns == total_turns
        ),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the examples back into one audit row per conversation, to verify what a trainer would see.

    ``turns_sha256`` hashes the role and text of each turn, each followed by a line feed. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under all loss masks, in order.
    """
    loss_text = substring(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    parsed_examples = examples.select(
        "conv_id",
        when(col("is_whole"), template.parse(col("text"))).alias("turns"),
        struct("n_turns", template.unescape(loss_text).alias("text")).alias("target"),
        length("text").alias("chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    targets = array_join(sort_array(collect_list("target")).text, "")
    return parsed_examples.groupBy("conv_id").agg(
        *alias_columns(
            n_turns=F.max(array_size("turns")).cast("long"),
            turns_sha256=F.max(sha2(array_join(serialized_turns, ""), 256)),
            loss_chars=length(targets).cast("long"),
            loss_sha256=sha2(targets, 256),
            formatted_chars=F.sum("chars"),
            n_examples=count("*"),
        )
    )
