"""Tests for fingerprint-based layout detection and chat template round trips. All turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json

from beatbook.llm.chat.layouts import (
    LAYOUTS,
    TURNS_TYPE,
    Layout,
    Turn,
    normalize_conversations,
    records_from_rows,
)
from beatbook.llm.chat.template import Template, format_conversations
from tests.llm.corpora import make_documents_df

EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [
    {"role": "user", "content": "Q"},
    {"role": "assistant", "content": [{"type": "text", "text": "A"}]},
]
RECORDS = [
    (
        {"completion": "A", "prompt": "Q", "meta": {"tags": [1]}},
        "prompt_completion",
        EXCHANGE,
    ),
    ({"prompt": "Q", "response": "A", "completion": None}, "prompt_response", EXCHANGE),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction_output", EXCHANGE),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        "instruction_response",
        [("user", "Q\n\nC"), EXCHANGE[1]],
    ),
    (
        {"system": 42, "question": "Q", "answer": "A"},
        "question_answer",
        [("system", "42"), *EXCHANGE],
    ),
    ({"messages": MESSAGES, "prompt": "Q"}, "messages", EXCHANGE),
    (
        {"messages": [{"role": "tool"}, {"content": "Q"}]},
        "messages",
        [("tool", ""), ("", "Q")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "from_value",
        EXCHANGE,
    ),
    (
        {"dialog": {"utterances": [{"speaker": {"role": "bot"}, "text": "[1]"}]}},
        "dialog",
        [("assistant", "[1]")],
    ),
    ({"prompt": "Q"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def records(spark, texts):
    return make_documents_df(
        spark, list(enumerate(texts)), "conv_id bigint, record string"
    )


def test_detects_layouts_and_extracts_turns(spark):
    texts = [*(json.dumps(record) for record, _, _ in RECORDS), None, "", '{"prompt": ']
    actual = (
        normalize_conversations(records(spark, texts))
        .orderBy("conv_id")
        .select("layout", "turns")
        .collect()
    )
    assert (
        actual == [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 3
    )


def test_layout_fingerprints_are_unique():
    fingerprints = [
        fingerprint for layout in LAYOUTS for fingerprint in layout.fingerprints()
    ]
    assert len(fingerprints) == len(set(fingerprints))


def test_custom_layout_can_be_built_from_unknown_record_paths(spark):
    unknown_df = records(spark, ['{"pair": {"ask": "Q", "reply": [{"part": "A"}]}}'])
    prompt_path, reply_path = normalize_conversations(unknown_df).first().paths
    assert (prompt_path, reply_path) == ("pair.ask", "pair.reply[].part")
    layout = Layout(
        "pair", (Turn("user", (prompt_path,)), Turn("assistant", (reply_path,)))
    )
    assert (
        normalize_conversations(
            unknown_df.withColumn("record", parse_json("record")), [layout]
        )
        .first()
        .turns
        == EXCHANGE
    )


def test_groups_rows_into_conversations_in_turn_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 10, None, None),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
    ]
    rows += [rows[3], (None, 0, "user", "?")]
    df = make_documents_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    assert dict(
        normalize_conversations(records_from_rows(df))
        .select("conv_id", "turns")
        .collect()
    ) == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("user", "?")],
    }
    assert format_conversations(
        normalize_conversations(records_from_rows(df.limit(0)))
    ).isEmpty()


@pytest.mark.parametrize(
    "template", [Template(), Template("[INST]", "[/INST]", "</s>\n", ("$1",))]
)
def test_arbitrary_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[\\\\\n $é\U0001f600",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def random_turn() -> dict:
        return {
            "role": rng.choice(["user", "assistant", random_text()]),
            "text": random_text(),
        }

    conversations = [
        [random_turn() for _ in range(num_turns)]
        for num_turns in [*range(6)] * 60 + [40_000]
    ]
    conversations.append([{"role": "assistant", "text": "long <\\ " * 100_000}])
    df = make_documents_df(
        spark, list(enumerate(conversations)), f"conv_id bigint, turns {TURNS_TYPE}"
    )
    formatted_col = col("formatted")
    spans_col = col("loss_spans")
    parsed_df = format_conversations(df, template).select(
        "conv_id",
        formatted_col,
        template.parse(formatted_col),
        template.masked_text(formatted_col, spans_col),
    )
    for conv_id, formatted_text, turns, loss_text in parsed_df.collect():
        assert [turn.asDict() for turn in turns] == conversations[conv_id]
        assert loss_text == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
        assert list(map(formatted_text.count, template.controls)) == [
            len(turns)
        ] * 3 + [0] * len(template.reserved)


def test_formatted_text_and_loss_spans(spark):
    turns = [{"role": None, "text": None}, {"role": "assistant", "text": r"a\b</s>"}]
    df = make_documents_df(
        spark, [(1, turns), (2, None)], f"conv_id bigint, turns {TURNS_TYPE}"
    )
    assert sorted(
        format_conversations(
            df, Template("<b>", "<m>", "</s>"), learn_end=True
        ).collect()
    ) == [
        (1, r"<b><m></s><b>assistant<m>a\b<\/s></s>", [(25, 12)]),
        (2, None, None),
    ]


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError, match="overlap"):
        Template(begin="<<a")


def test_query_plan_has_no_python_udfs(spark, capsys):
    format_conversations(normalize_conversations(records(spark, ["{}"]))).explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Pandas", "Arrow")
    )
