"""Convert chat event logs into training text with a loss mask.

An event has `conv_id`, `seq`, `message_id`, `kind`, `role` and `text`. The ids and `seq` may be of any
sortable type. A turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`.
"""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from vacancylake.functions.columns import let
from vacancylake.llm.corpus import unused_column_name
from vacancylake.llm.joins import look_up
from vacancylake.operators.sequences import (
    with_range_segments,
    running_sum,
    with_running_aggregates,
)
from vacancylake.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

EVENT_KINDS = ("create", "delta", "edit", "regenerate", "delete")

PART_BYTES = 16 << 20


def format_log(
    events: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_bytes: int | None = PART_BYTES,
) -> DataFrame:
    """Reduce a log to its final messages and render them in parts of about `part_bytes`; see `fold_events`, `render`.

    Conversation sizes are estimated first. Those guaranteed to fit in one part need a single shuffle,
    by `conv_id`. The rest are aggregated per message and rendered per part, so the log can be
    arbitrarily skewed. Both paths produce the same rows. If `part_bytes` is None, size estimation
    and splitting are skipped. An empty log returns no rows.
    """

    def render_unsplit(df: DataFrame) -> DataFrame:
        return render(fold_events(df.repartition("conv_id")), trained_roles)

    if (
        part_bytes is None
        or (oversized := _find_oversized_conversations(events, part_bytes)).isEmpty()
    ):
        return render_unsplit(events)
    flag_col = unused_column_name(events, "outsized")
    flagged = look_up(events, col("conv_id"), oversized, flag_col)
    oversized_parts = render(
        fold_events(flagged.filter(isnotnull(flag_col))), trained_roles, part_bytes
    )
    return render_unsplit(flagged.filter(isnull(flag_col))).union(oversized_parts)


def fold_events(events: DataFrame) -> DataFrame:
    """Return the final state of each message: `conv_id`, `message_id`, `position`, `role` and `text`.

    A message's events apply in `seq` order, nulls first. `delta` appends text. `create`, `edit` and
    `regenerate` replace the text, and `delete` removes the message until one of those three follows.
    A message keeps the `position` of its first event and its first non-null role.

    A null text or role is treated as empty. Duplicate events count once. Ties on `seq` are broken by
    applying deltas last, then by kind and text. Unknown event kinds and extra columns are ignored.
    A null id is a valid grouping key. Superseded events are never collected.
    """
    event = struct(
        "seq",
        (col("kind") == "delta").alias("appends"),
        "kind",
        coalesce("text", lit("")).alias("text"),
    )
    log = events.filter(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id", "message_id", "role", event.alias("event")
    )
    last_reset = F.max(when(~col("event.appends"), col("event"))).over(
        Window.partitionBy("conv_id", "message_id")
    )
    messages = (
        log.withColumn("is_live", coalesce(col("event") >= last_reset, lit(True)))
        .groupBy("conv_id", "message_id")
        .agg(
            F.min(struct("event.seq"))["seq"].alias("position"),
            F.min(when(col("role").isNotNull(), struct("event.seq", "role")))[
                "role"
            ].alias("role"),
            sort_array(collect_set(when(col("is_live"), col("event")))).alias("live"),
        )
    )
    return messages.filter(col("live")[0]["kind"] != "delete").select(
        "conv_id",
        "message_id",
        "position",
        coalesce("role", lit("")).alias("role"),
        array_join("live.text", "").alias("text"),
    )


def render(
    messages: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_bytes: int | None = None,
) -> DataFrame:
    """Render the output of `fold_events` as `conv_id`, `part`, the formatted `text` and its `loss_spans`.

    Each span gives the zero-based `start` and the `length`, in UTF-8 bytes, of a message from one of
    `trained_roles`, excluding the turn markers. Messages are ordered by `position`, then `message_id`.

    Without `part_bytes`, each conversation is rendered as part 0 and must fit in one row. With it, a
    conversation of any length is split at turn boundaries into numbered parts of about that size, which
    concatenate to the same text. No task then holds more than one part in memory.
    """
    header = concat(lit(TURN_START), url_encode(coalesce("role", lit(""))), lit("\n"))
    turns = messages.select(
        "conv_id",
        struct("position", "message_id").alias("place"),
        concat(header, escape(coalesce("text", lit(""))), lit(TURN_END)).alias("turn"),
        when(col("role").isin(*trained_roles), octet_length(header)).alias("loss_from"),
    )
    keys = ["conv_id"]
    turn_bytes = octet_length("turn")
    if part_bytes is not None:
        keyed_turns = turns.withColumn("conversation", struct("conv_id"))
        segmented = with_range_segments(
            keyed_turns, ["conversation", "place"], partial(materialize, label="turns")
        )
        with_offsets = with_running_aggregates(
            segmented,
            ["conversation"],
            ["place", "turn"],
            before=running_sum(turn_bytes),
        )
        turns = with_offsets.withColumn("part", floor(col("before") / part_bytes))
        keys = [*keys, "part"]

    running_window = (
        Window.partitionBy(*keys)
        .orderBy("place", "turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = struct(
        (col("start") + col("loss_from")).alias("start"),
        (turn_bytes - col("loss_from") - len(TURN_END)).alias("length"),
    )
    rendered = (
        turns.withColumn(
            "start", (F.sum(turn_bytes).over(running_window) - turn_bytes).cast("int")
        )
        .groupBy(*keys)
        .agg(
            array_join(
                sort_array(collect_list(struct("start", "turn")))["turn"], ""
            ).alias("text"),
            sort_array(collect_list(when(col("loss_from").isNotNull(), span))).alias(
                "loss_spans"
            ),
        )
    )
    part = lit(0).cast("bigint") if part_bytes is None else col("part")
    return rendered.select("conv_id", part.alias("part"), "text", "loss_spans")


def escape(text: Column) -> Column:
    """Reversibly escape special tokens by inserting a backslash after each `<` followed by a pipe or backslash."""
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return replace(text, lit("<\\"), lit("<"))


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of structs with each turn's original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(
            role.alias("role"), unescape(substr(turn, length(header) + 2)).alias("text")
        )

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each loss span, in order."""

    def extract_spans(text_bytes: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: unescape(
                substr(text_bytes, span["start"] + 1, span["length"]).cast("string")
            ),
        )

    return let(text.cast("binary"), extract_spans)


def _find_oversized_conversations(events: DataFrame, part_bytes: int) -> DataFrame:
    """Return conversations that may exceed `part_bytes`, with `conv_id` as `key`.

    The size is an upper bound that assumes every event is a separate, fully escaped turn.
    """
    text_bytes, role_bytes = (
        zeroifnull(octet_length(name)).cast("bigint") for name in ("text", "role")
    )
    max_turn_bytes = 2 * text_bytes + 3 * role_bytes + len(f"{TURN_START}\n{TURN_END}")
    sizes = events.groupBy(col("conv_id").alias("key")).agg(
        F.sum(max_turn_bytes).alias("most_bytes")
    )
    return materialize(
        sizes.filter(col("most_bytes") > part_bytes), "outsized-conversations"
    )
