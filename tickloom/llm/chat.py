"""Chat formatting: replay an event log into final messages, then render them with a loss mask.

Uses only built-in Spark functions. All steps partition by conversation and part, so converting
an event log to training text takes a single shuffle.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import text_or_empty, with_computed
from tickloom.llm.screens import BloomFilter

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURNS_PER_PART = 256

_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a turn as `role_start`, the role, `role_end`, the text and `turn_end`.

    These markers and the `reserved` strings of other chat formats are escaped in roles and texts:
    a backslash is inserted after their first character, and existing backslashes are doubled. For
    example, `</s>` becomes `<\/s>`, so message text cannot inject an end-of-turn marker.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more and no backslash"
            )

    @property
    def control_strings(self) -> list[str]:
        """The strings that are escaped inside roles and texts."""
        markers = (self.role_start, self.role_end, self.turn_end, *self.reserved)
        return [marker.strip() for marker in markers]

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in the text."""
        control_pattern = "|".join(map(re.escape, self.control_strings))
        return F.regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text exactly."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of (`role`, `text`) structs, one per turn."""
        role_start, role_end, turn_end = map(
            re.escape, (self.role_start, self.role_end, self.turn_end)
        )
        turn_pattern = F.lit(rf"(?s){role_start}(.*?){role_end}(.*?){turn_end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def loss_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        span_texts = F.transform(
            spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(span_texts, ""))


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the conversation part index for a row's `turn`. Null turns go in the last part."""
    return F.floor(_turn_number() / turns_per_part)


def apply_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the final messages of a chat log: `conv_id`, `turn`, `message_id`, `role`, `text`.

    Each event has a message key (`conv_id`, `turn`, `message_id`), a sequence number `seq`, a
    `kind`, a `role` and a `text`. Events are applied in `seq` order:

    - `message`, `edit` and `regenerate` overwrite the text;
    - `delta` appends streamed text;
    - `delete` removes the message, unless a later event sets its text again.

    A message takes the first non-null role among its events. Null texts and roles become empty
    strings, keys are compared null-safely, and a null `seq` sorts first. Duplicate events are
    applied once, and unknown kinds are ignored. On `seq` ties, deltas are applied last and other
    events are ordered by kind and text.

    The log is partitioned by conversation and by ranges of `turns_per_part` turn numbers, which
    spreads a hot conversation across tasks. Events pass through a sort that can spill to disk, and
    only those that contribute to the final text are collected. All events for a single message
    still go to one task.
    """
    part = turn_part_index(turns_per_part)
    is_delta = F.col("kind") == "delta"
    message_key = ["conv_id", part, "turn", "message_id"]
    valid_events = (
        events.filter(F.col("kind").isin(*EVENT_KINDS))
        .select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
        .withColumn("text", text_or_empty("text"))
        .repartition("conv_id", part)
    )
    newest_first = [F.desc("seq"), is_delta.desc(), F.desc("kind"), F.desc("text")]
    message_window = Window.partitionBy(*message_key).orderBy(*newest_first)
    later_versions = F.count_if(~is_delta).over(
        message_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_current = F.col("stands")
    fragments = F.collect_set(F.when(is_current, F.struct("seq", is_delta, "text")))
    first_role = F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))[
        "role"
    ]
    return (
        valid_events.withColumn("stands", later_versions == 0)
        .groupBy(*message_key)
        .agg(
            text_or_empty(first_role).alias("role"),
            F.array_join(F.sort_array(fragments)["text"], "").alias("text"),
            F.bool_or(is_current & (F.col("kind") == "delete")).alias("deleted"),
        )
        .filter(~F.col("deleted"))
        .select("conv_id", "turn", "message_id", "role", "text")
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render final messages as training text: `conv_id`, `part`, `formatted`, `loss_spans`.

    Messages are ordered by `turn` (nulls last), then by `message_id`, role and text. `loss_spans`
    holds the (`start`, `end`) offsets of each message text whose role is in `template.loss_roles`.
    Offsets are 0-based, end-exclusive and measured in code points.

    Each part covers `turns_per_part` turn numbers, so a very long conversation does not produce one
    oversized row. Concatenating the parts in order gives the full conversation. Output from
    `apply_events` with the same `turns_per_part` is not shuffled again.
    """
    role = text_or_empty("role")
    text = text_or_empty("text")
    header = F.concat(
        F.lit(template.role_start), template.escape(role), F.lit(template.role_end)
    )
    turns = messages.select(
        "conv_id",
        turn_part_index(turns_per_part).alias("part"),
        _turn_number().alias("turn"),
        "message_id",
        header.alias("head"),
        template.escape(text).alias("body"),
        role.isin(*template.loss_roles).alias("has_loss"),
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "message_id", "head", "body"
    )
    rendered = F.concat("head", "body", F.lit(template.turn_end))
    running_length = F.sum(F.length(rendered)).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", rendered.alias("text"))))
    return (
        turns.withColumn("end", (running_length - len(template.turn_end)).cast("int"))
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns["text"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("has_loss"), span))).alias(
                "loss_spans"
            ),
        )
    )


def audit_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests of each conversation using only its rendered text and loss mask.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns`.
    `loss_chars` and `loss_sha256` cover the unescaped text in the loss spans. SHA-256 digests of
    parts cannot be combined, so unlike `render_conversations` this holds each conversation in one
    row. Conversations that end within their first part are hashed before aggregation; only the
    text of longer ones is collected.
    """
    # A Bloom filter false positive only causes a short conversation to be collected, with the same result.
    multipart_filter = BloomFilter(parts.filter(F.col("part") != 0), "conv_id")
    formatted = F.col("formatted")
    projected_df = parts.select("conv_id", "part", "formatted", "loss_spans")
    flagged_df = multipart_filter.marked(projected_df, "is_long", "conv_id")
    loss_text = template.loss_text(formatted, F.col("loss_spans"))
    single_part_digests = F.when(
        ~F.col("is_long"), _build_digests(F.col("turns"), F.col("loss"))
    )
    part_to_collect = F.when(F.col("is_long"), F.struct("part", "turns", "loss"))
    multipart_digests = _build_digests(
        F.flatten("parts.turns"), F.array_join("parts.loss", "")
    )
    return (
        with_computed(flagged_df, turns=template.parse(formatted), loss=loss_text)
        .groupBy("conv_id")
        .agg(
            F.first(single_part_digests).alias("digests"),
            F.sort_array(F.collect_list(part_to_collect)).alias("parts"),
            F.sum(F.length(formatted)).alias("formatted_chars"),
        )
        .transform(with_computed, digests=F.coalesce("digests", multipart_digests))
        .select("conv_id", "digests.*", "formatted_chars")
    )


def _turn_number() -> Column:
    return F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))


def _build_digests(turns: Column, loss_text: Column) -> Column:
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return F.struct(
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
    )
