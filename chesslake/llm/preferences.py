"""Format conversation pairs for preference training, without Python UDFs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.llm.tables import (
    broadcast_if_small,
    null_to_empty,
    materialize_to_storage,
)
from chesslake.operators.tuning import with_columns_once

TURNS_PER_ROW = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format (ChatML by default) and the role whose turns the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.after_text))

    def is_trained(self, turn: Column) -> Column:
        """Return whether the turn's text contributes to the loss."""
        return turn["role"] == self.trained_role

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""
        rendered = F.transform(
            turns, lambda turn: F.concat(self._head(turn), self._body(turn))
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the per-character loss mask for :meth:`render`: ``1`` if trained on, else ``0``.

        The mask is built from the turn structure, so template markers inside a turn's text cannot
        misalign it.
        """

        def mask_turn(turn: Column) -> Column:
            flag = self.is_trained(turn).cast("int").cast("string")
            header_mask = F.repeat(F.lit("0"), F.length(self._head(turn)))
            return F.concat(header_mask, F.repeat(flag, F.length(self._body(turn))))

        return F.array_join(F.transform(turns, mask_turn), "")


def collect_turns(
    turns: DataFrame, *keys: str, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Aggregate each conversation into a sorted ``turns`` array of ``role`` and ``text`` structs.

    Duplicate rows are dropped. Turns are sorted by zero-based ``turn`` number, nulls first, with
    ties broken by role and text. To bound task memory, long conversations are split into chunks of
    ``turns_per_row`` turns, one row per chunk, indexed by ``stretch``.
    """
    chunk_index = F.expr(f"greatest(turn, 0) DIV {turns_per_row} AS stretch")
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    messages = F.transform(sorted_turns, lambda turn: turn.dropFields("turn"))
    return turns.groupBy(*keys, chunk_index).agg(messages.alias("turns"))


def _fill_null_turns(turns: str) -> Column:
    def fill_null_fields(turn: Column) -> Column:
        return F.struct(
            *(null_to_empty(turn[name]).alias(name) for name in ("role", "text"))
        )

    return F.coalesce(F.transform(turns, fill_null_fields), F.array())


def _clear_shared_after_divergence(df: DataFrame, pair_id: str) -> DataFrame:
    """Set ``shared`` to 0 in every chunk after the first one in which a pair diverges."""
    df = df.withColumns(
        {"pair": F.col("row")[pair_id], "stretch": F.col("row.stretch")}
    )
    long_pairs = materialize_to_storage(
        df.filter("stretch > 0").selectExpr("pair AS long_pair").distinct()
    )
    if long_pairs.isEmpty():
        return df
    divergence_points = materialize_to_storage(
        df.join(broadcast_if_small(long_pairs), F.expr("pair <=> long_pair"))
        .filter("shared < greatest(size(chosen), size(rejected))")
        .groupBy("long_pair")
        .agg(F.min("stretch").alias("fork"))
    )
    df = df.join(
        broadcast_if_small(divergence_points), F.expr("pair <=> long_pair"), "left"
    )
    return df.withColumn("shared", F.expr("if(stretch > fork, 0, shared)"))


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    chosen: str = "chosen",
    rejected: str = "rejected",
    pair_id: str | None = None,
) -> DataFrame:
    """Split two arrays of ``role`` and ``text`` structs into a prompt and two completions.

    ``prompt`` is the longest common prefix of turns, and ``prompt_turns`` is its length. The
    remaining turns become ``chosen_text`` and ``rejected_text``, with loss masks ``chosen_mask``
    and ``rejected_mask``. These replace the two arrays and any existing columns of the same name.

    No rows are dropped or truncated. ``status`` is ``identical`` if the conversations are equal,
    ``no_answer`` if either completion has no turn from the trained role, ``no_prompt`` if the first
    turns differ, and ``ok`` otherwise. Null roles, texts and conversations are treated as empty.

    Pass a ``pair_id`` column if pairs can span multiple rows, as with :func:`collect_turns`.
    Concatenating their texts and masks in ``stretch`` order then gives those of the full pair.
    """
    conversations = {
        "chosen": _fill_null_turns(chosen),
        "rejected": _fill_null_turns(rejected),
    }
    df = pairs.select(
        F.struct("*").alias("row"),
        *(conversations[name].alias(name) for name in conversations),
    )
    turn_matches = F.zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    first_mismatch = F.array_position(F.array_append(turn_matches, False), False)
    df = with_columns_once(df, {"shared": (first_mismatch - 1).cast("int")})
    if pair_id:
        df = _clear_shared_after_divergence(df, pair_id)

    prefix_length = F.col("shared")
    completions = {
        name: F.slice(name, prefix_length + 1, F.size(name) - prefix_length)
        for name in conversations
    }
    has_answer = [
        F.exists(completion, template.is_trained) for completion in completions.values()
    ]
    columns = {
        name: F.col("row")[name]
        for name in pairs.columns
        if name not in (chosen, rejected)
    }
    columns["status"] = (
        F.when(F.greatest(*map(F.size, conversations)) == prefix_length, "identical")
        .when(~(has_answer[0] & has_answer[1]), "no_answer")
        .when(prefix_length == 0, "no_prompt")
        .otherwise("ok")
    )
    columns |= {
        "prompt_turns": prefix_length,
        "prompt": template.render(F.slice("chosen", 1, prefix_length)),
    }
    for name, completion in completions.items():
        columns |= {
            f"{name}_text": template.render(completion),
            f"{name}_mask": template.mask(completion),
        }
    return df.select(*(column.alias(name) for name, column in columns.items()))
