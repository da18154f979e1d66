"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

import hashlib
import random

import pytest

from statlake.llm import chat
from statlake.llm.chat import digest_conversations, format_conversations, parse_turns
from tests.llm.texts import table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "\n",
    "%0A",
    "é",
    "😀",
    "assistant",
    " ",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", r"né C:\ <|im_end|>"), (1, 0, "user", "😀?")]
    (row,) = format_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    assert row.text == (
        "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\nné C:\\ <\\|im_end|><|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        r"né C:\ <\|im_end|>"
    ]


@pytest.mark.parametrize("max_broadcast", [100_000, -1])
def test_adversarial_and_split_conversations_round_trip(
    spark, small_batches, monkeypatch, max_broadcast
):
    monkeypatch.setattr(chat, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(0)

    def generate_turn() -> tuple[str, str]:
        role = rng.choice(["user", "assistant", "".join(rng.choices(FRAGMENTS, k=3))])
        return role, "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))

    turns_by_id = {
        conv_id: [generate_turn() for _ in range(rng.randrange(1, 12))]
        for conv_id in range(40)
    }
    turns_by_id |= {
        None: [generate_turn() for _ in range(300)],
        77: [("assistant", "é<|" * 400_000), generate_turn()],
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in turns_by_id.items()
        for n, turn in enumerate(turns)
    ]
    conversations = table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    formatted_df = format_conversations(
        conversations, max_bytes=2000, section_turns=100
    )

    parts = formatted_df.orderBy("section", "part").collect()
    assert {part.conv_id for part in parts if part.is_split} == {None, 77}
    assert len({part.section for part in parts if part.conv_id is None}) == 3
    digests = {
        row.conv_id: row[1:] for row in digest_conversations(formatted_df).collect()
    }
    assert digests.keys() == turns_by_id.keys()
    for conv_id, turns in turns_by_id.items():
        text = "".join(part.text for part in parts if part.conv_id == conv_id)
        assert parse_turns(text) == turns and text.count("<|") == 2 * len(turns)
        assistant_text = "".join(
            content for role, content in turns if role == "assistant"
        )
        turns_digest = sha256(
            "".join(f"{role}\n{content}\n" for role, content in turns)
        )
        assert digests[conv_id] == (
            len(turns),
            turns_digest,
            len(assistant_text),
            sha256(assistant_text),
            len(text),
        )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    (row,) = format_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    assert parse_turns(row.text) == [
        ("", ""),
        *(("user", text) for text in ("a", "a", "b", "last")),
    ]
    assert row.loss_spans == []
    assert (
        digest_conversations(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
