"""Test chat event replay and conversation rendering. All conversations are synthetic."""

import hashlib
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import rows
from tests.llm.corpus import with_conflicting_columns
from tickloom.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    audit_conversations,
    apply_events,
    render_conversations,
)
from tickloom.session import using_settings
from tickloom.sources.tables import create_local_df

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
MESSAGES_SCHEMA = "conv_id long, turn long, message_id long, role string, text string"


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    histories = [
        [("message", "Hi"), ("delta", " the"), ("delta", "re")],
        [("message", "tpyo"), ("delta", "!"), ("edit", "typo")],
        [
            ("message", "A"),
            ("delta", "b"),
            ("regenerate", None),
            ("delta", "c"),
            ("delta", "c"),
        ],
        [("message", "gone"), ("delete", None), ("delta", "late")],
        [("message", "gone"), ("delete", None), ("edit", "back")],
        [
            ("delta", "no"),
            ("delta", None),
            ("typing", "?"),
            (None, "?"),
            ("delta", " start"),
        ],
    ]
    log = [
        (1, turn, 0, 10 * seq + turn, kind, None if seq else "user", text)
        for turn, history in enumerate(histories)
        for seq, (kind, text) in enumerate(history)
    ]
    duplicated_events = create_local_df(spark, log[::-1] + log, EVENTS_SCHEMA)
    assert rows(
        apply_events(with_conflicting_columns(duplicated_events)),
        "turn",
        "role",
        "text",
    ) == [
        (0, "user", "Hi there"),
        (1, "user", "typo"),
        (2, "user", "cc"),
        (4, "user", "back"),
        (5, "user", "no start"),
    ]


def test_null_keys_and_tied_sequence_numbers(spark):
    events = [
        (None, "delta", "lost"),
        (1, "delta", "z"),
        (1, "delta", "y"),
        (1, "message", "x"),
    ]
    log = [(None, None, None, seq, kind, None, text) for seq, kind, text in events]
    assert rows(apply_events(create_local_df(spark, log, EVENTS_SCHEMA))) == [
        (None, None, None, "", "xyz")
    ]


def test_random_log_matches_sequential_replay(spark):
    random, state, log = Random(0), {}, []
    for seq in range(3000):
        message_key = (
            random.randrange(20),
            100 * random.randrange(10),
            random.randrange(2),
        )
        kind, text = random.choice([*EVENT_KINDS, "delta", "delta"]), random.choice(
            "abc"
        )
        log.append((*message_key, seq, kind, "user", text))
        if kind != "delta":
            state[message_key] = None if kind == "delete" else text
        elif state.setdefault(message_key, "") is not None:
            state[message_key] += text
    random.shuffle(log)
    assert rows(
        apply_events(create_local_df(spark, log + log[:500], EVENTS_SCHEMA))
    ) == sorted(
        (*message_key, "user", text)
        for message_key, text in state.items()
        if text is not None
    )


def test_shuffles_once_and_spreads_hot_conversation_across_partitions(
    spark, tmp_path, capsys
):
    log = [(1, turn, 0, 0, "message", "user", "hi") for turn in range(5000)]
    create_local_df(spark, log, EVENTS_SCHEMA).write.parquet(f"{tmp_path}/log")
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts = render_conversations(
            apply_events(spark.read.parquet(f"{tmp_path}/log"))
        )
        parts.explain()
        assert len(set(parts.select(F.spark_partition_id()).collect())) > 4
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_audit_is_independent_of_part_size(spark):
    turns_by_conv = {None: [0, 1, 2], 1: [0], 2: [-1, 0], 3: [5, 6], 4: [0, None]}
    data = [
        (key, turn, 0, "assistant", f"<s>{turn}")
        for key in turns_by_conv
        for turn in turns_by_conv[key]
    ]
    messages = create_local_df(spark, data, MESSAGES_SCHEMA)
    unsplit_audit, split_audit = (
        rows(audit_conversations(render_conversations(messages, turns_per_part=n)))
        for n in (256, 1)
    )
    assert unsplit_audit == split_audit
    assert [row[:2] for row in unsplit_audit] == [
        (key, len(turns)) for key, turns in turns_by_conv.items()
    ]


def test_loss_mask_covers_exactly_the_assistant_text(spark):
    turns = [(0, "user", "é</s>"), (1, "assistant", "😀 ok"), (1, "assistant", "😀 ok")]
    messages = [
        (1, turn, 0, role, text) for turn, role, text in [(None, None, None), *turns]
    ]
    parts = render_conversations(
        with_conflicting_columns(create_local_df(spark, messages, MESSAGES_SCHEMA))
    )
    part, null_turn_part = sorted(parts.collect())
    answer = "<|assistant|>\n😀 ok</s>\n"
    assert part.formatted == f"<|user|>\né<\\/s></s>\n{answer}{answer}"
    assert (null_turn_part.formatted, null_turn_part.loss_spans) == ("<||>\n</s>\n", [])
    assert [part.formatted[start:end] for start, end in part.loss_spans] == [
        "😀 ok"
    ] * 2


def test_text_and_role_cannot_inject_template_markers(spark):
    template = ChatTemplate()
    fragments = [
        "\\",
        "<",
        "|",
        ">",
        "\n",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "$1",
    ]
    adversarial_texts = [
        "".join(combination) for combination in product(fragments, repeat=3)
    ]
    messages = [
        (conv_id, 0, 0, text, text) for conv_id, text in enumerate(adversarial_texts)
    ]
    parts = render_conversations(create_local_df(spark, messages, MESSAGES_SCHEMA))
    parsed_rows = parts.select(
        "conv_id", "formatted", template.parse(parts.formatted)
    ).collect()
    assert len(parsed_rows) == len(adversarial_texts)
    for conv_id, formatted, turns in parsed_rows:
        assert turns == [(adversarial_texts[conv_id], adversarial_texts[conv_id])]
        assert formatted.count("</s>") == 1 and "[INST]" not in formatted


def test_long_conversation_is_rendered_in_parts_and_audited_as_one(spark):
    turns = [
        (("user", "assistant")[turn % 2], f"turn {turn} </s>") for turn in range(600)
    ]
    turns[301] = ("assistant", "long\\ " * 200_000)
    messages = [(7, turn, 0, *content) for turn, content in enumerate(turns)]
    parts = render_conversations(
        create_local_df(spark, messages[::-1], MESSAGES_SCHEMA)
    )
    assert rows(parts, "part") == [(0,), (1,), (2,)]

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    transcript_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    assert rows(audit_conversations(parts))[0][:5] == (
        7,
        600,
        transcript_digest,
        len(loss_text),
        loss_digest,
    )


def test_empty_log_produces_no_conversations(spark):
    assert (
        audit_conversations(
            render_conversations(
                apply_events(create_local_df(spark, [], EVENTS_SCHEMA))
            )
        ).collect()
        == []
    )


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="\n")
