"""Format preference data: one shared prompt and two masked completions for each pair.

A chosen and a rejected conversation usually begin alike. Their longest common
run of turns is rendered once, as the prompt; what follows on either side is
rendered as a completion, with a mask of the parts that the model should learn.
Everything is a Spark expression over arrays of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(TURN_END + "\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _learned(turns: Column, role: str) -> Column:
    """Start and end, in characters of the rendered turns, of what turns of ``role`` say."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_header(turn))
        end = start + F.length(_body(turn))
        said = F.array(F.struct(start.alias("start"), (end - 1).alias("end")))  # without the line break
        spans = F.when(turn["role"] == role, F.concat(state["spans"], said)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, begin, add, lambda state: state["spans"])


def format_preferences(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``pair_id`` of ``turns(pair_id, chosen, turn, role, text)``.

    ``chosen`` says which of the pair's two conversations a turn belongs to.
    Returns ``pair_id``, ``n_common`` (turns in the prompt), ``prompt``, and for
    either side a completion and its mask: the character ranges of that
    completion, end excluded, that turns of ``learned_role`` fill, with their
    end marker. Joined to the prompt, a completion gives its whole conversation.

    Turns follow ``turn``, then role and text; a missing number comes first.
    Exactly repeated turns count once. A null role is ``user``, a null text is
    empty, and a null ``chosen`` counts as rejected. Markers of the template
    inside a text are broken by a space, so a text can't open or close a turn.
    A pair with one side only has no common turns and an empty completion on
    the other side; two equal sides give two empty completions. Rows without
    ``pair_id`` make up one pair. An empty table gives an empty result; other
    columns are left out.
    """
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    turn = F.struct(
        F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("user")).alias("role"), text.alias("text")
    )
    is_chosen = F.coalesce("chosen", F.lit(False))

    def side(wanted: Column) -> Column:
        return F.sort_array(F.array_distinct(F.collect_list(F.when(wanted, turn))))

    pairs = turns.groupBy("pair_id").agg(side(is_chosen).alias("chosen"), side(~is_chosen).alias("rejected"))
    said = [F.transform(name, lambda t: F.struct(t["role"], t["text"])) for name in ("chosen", "rejected")]
    differs = F.array_position(F.zip_with(*said, lambda a, b: ~a.eqNullSafe(b)), True)
    common = F.when(differs == 0, F.size("chosen")).otherwise(differs - 1).cast("int")

    def rest(name: str) -> Column:
        return F.slice(name, F.col("n_common") + 1, F.greatest(F.size(name) - F.col("n_common"), F.lit(0)))

    cut = pairs.withColumn("n_common", common).select(
        "pair_id", "n_common", F.slice("chosen", 1, F.col("n_common")).alias("shared"),
        rest("chosen").alias("chosen"), rest("rejected").alias("rejected"),
    )
    return cut.select(
        "pair_id",
        "n_common",
        _render(F.col("shared")).alias("prompt"),
        _render(F.col("chosen")).alias("chosen"),
        _learned(F.col("chosen"), learned_role).alias("chosen_mask"),
        _render(F.col("rejected")).alias("rejected"),
        _learned(F.col("rejected"), learned_role).alias("rejected_mask"),
    )
