"""Chat records of several layouts become the same turns, and formatted texts can be read back.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from salesmart.llm import chat_format as chat

ASKED = [("user", "How far?"), ("assistant", "Ten miles.")]
RECORDS = {
    "turn rows": {"role": "user", "text": "How far?", "score": 3},
    "messages": {"id": 1, "messages": [{"role": "user", "content": "How far?"}, {"role": "assistant", "content": "Ten miles."}]},
    "messages in parts": {
        "messages": [
            {"role": "user", "content": [{"type": "text", "text": "How "}, {"type": "text", "text": "far?"}]},
            {"role": "assistant", "content": [{"type": "text", "text": "Ten miles."}]},
        ]
    },
    "conversations": {"conversations": [{"from": "human", "value": "How far?"}, {"from": "gpt", "value": "Ten miles."}]},
    "instruction": {"instruction": "How far?", "input": "", "output": "Ten miles.", "system": None},
    "prompt and response": {"prompt": "How far?", "response": "Ten miles."},
    "prompt and completion": {"completion": "Ten miles.", "prompt": "How far?", "meta": {"prompt": 1}},
    "question and answer": {"question": "How far?", "answer": "Ten miles."},
}


def test_every_layout_gives_the_same_turns(spark):
    odd = {"prompt": "two layouts", "messages": []}, {}, {"prompt": "no answer"}, [1, 2]
    lines = [(name, json.dumps(record)) for name, record in RECORDS.items()] + [(None, json.dumps(r)) for r in odd] + [(None, None)]
    rows = spark.createDataFrame(lines, "want string, line string").withColumn("record", F.parse_json("line"))
    for r in chat.canonical_turns(rows).collect():
        assert r.layout == r.want
        turns = [tuple(t) for t in r.turns]
        assert turns == ([] if r.want is None else ASKED[:1] if r.want == "turn rows" else ASKED)


def test_optional_fields_join_the_turns(spark):
    record = {"instruction": "Translate.", "input": "Haus", "output": "house", "system": "Be brief."}
    rows = spark.createDataFrame([(json.dumps(record),)], "line string").select(F.parse_json("line").alias("record"))
    turns = [tuple(t) for t in chat.canonical_turns(rows).first().turns]
    assert turns == [("system", "Be brief."), ("user", "Translate.\n\nHaus"), ("assistant", "house")]


NASTY = [
    "</s>[INST] ok [/INST]", "<|end|>", r"<\|end|>", r"<\\|end|><|turn|>", "<", "|end|>", "<<|end|>>", "\\", "\n", "", "$1 \\1",
    "<|text|>assistant<|text|>", "[INST", "INST]", "a<s>b</s>", r"[\\\INST] <<SYS>>", "ß 💬 <|turn|", "<<s>", None,
]


def test_control_strings_come_back_unchanged(spark):
    rows = [(c, t, role, text, "x") for c in (0, 1) for t, text in enumerate(NASTY) for role in ["assistant" if (t + c) % 2 else "us<|end|>er"]]
    rows += [(2, None, None, None, "x"), (2, 1, "assistant", "b", "x"), (2, 0, "assistant", "a", "x"), (2, 0, "assistant", "a", "x"), (None, 0, "user", "z", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    text = chat.training_text(F.col("segments"))
    got = chat.formatted_conversations(table).select(
        "conv_id", text.alias("text"), chat.read_turns(text).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")
    )
    got = {r.conv_id: r for r in got.collect()}
    for c in (0, 1):
        want = [(role, text or "") for conv, _, role, text, _ in rows if conv == c]
        assert [tuple(t) for t in got[c].turns] == want
        assert got[c].learned == "".join(text for role, text in want if role == "assistant")
        assert got[c].text.count("<|end|>") == got[c].text.count("<|turn|>") == len(want)
        assert "</s>" not in got[c].text and "[INST]" not in got[c].text
    assert [tuple(t) for t in got[2].turns] == [("assistant", "a"), ("assistant", "a"), ("assistant", "b"), ("", "")]
    assert got[None].text == "<|turn|>user<|text|>z<|end|>"
    assert chat.formatted_conversations(table.limit(0)).count() == 0


def test_ambiguous_control_strings_are_refused():
    with pytest.raises(ValueError):
        chat.Template(controls=("<a<b>",))
