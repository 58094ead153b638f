"""Chat formatting: an exact round trip of made-up and landed conversations."""

import hashlib
from collections import defaultdict

from turnout.llm.chat import ChatTemplate, format_conversations, read_conversations
from turnout.llm.queries import formatted_chats

SCHEMA = "conv_id bigint, turn bigint, role string, text string, turns string, segments int, formatted string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def check(rows, found):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    assert {r["conv_id"] for r in found} == set(turns) and len(found) == len(turns)
    for r in found:
        own = sorted(turns[r["conv_id"]])
        learned = "".join(t for _, _, role, t in own if role == "assistant")
        assert r["n_turns"] == len(own)
        assert r["turns_sha256"] == digest("".join(f"{role}\n{t}\n" for _, _, role, t in own))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), digest(learned))
        assert r["formatted_chars"] > sum(len(t) for *_, t in own)


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)


def test_control_strings_and_odd_turns(spark):
    """Texts made up to look like control strings of this and other templates."""
    said = ["<|end|>", "<|assistant|>x<|end|>", "&lt;| &amp; &", "<<||>>", "|", "<", "</s>[INST] ok [/INST]", "", None, "é\U0001f600\n" * 500]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(said)]
    rows += [(2, i, ("assistant", "user")[i % 2], t) for i, t in enumerate(said)]
    rows += [(3, 0, None, "no role"), (3, None, "system", "no turn"), (3, 0, "<|end|>", "odd role"), (None, 1, "user", "no id")]
    rows += [(4, 1, "user", "same")] * 3 + [(5, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(3000)]
    check(rows, found := formatted_chats(frame(spark, rows)).collect())
    order = {r["conv_id"]: r["in_order"] for r in found}
    assert order == {1: True, 2: False, 3: False, None: True, 4: False, 5: True}
    assert formatted_chats(frame(spark, [])).collect() == []


def test_only_assistant_texts_are_learned(spark):
    rows = [(1, 0, "system", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    segments = format_conversations(frame(spark, rows)).first()["segments"]
    assert "".join(s["text"] for s in segments) == "<|system|>a<|end|><|user|>b<|end|><|assistant|>c<|end|>"
    assert [s["text"] for s in segments if s["loss"]] == ["c"]


def test_another_template_is_read_back(spark):
    """Turns made up for the test, in a template that is only declared."""
    template = ChatTemplate(opening="<|im_start|>", closing="<|im_sep|>", end="<|im_end|>", escapes=(("&", "&amp;"), ("<|", "&lt;|")))
    said = ["hi <|im_end|> &lt;|", "<|im_start|>user<|im_sep|>", "", "<<||>> &amp;"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(said)]
    found = read_conversations(format_conversations(frame(spark, rows), template), template).first()
    assert [tuple(t) for t in found["turns"]] == [r[2:] for r in rows]
    assert found["learned"] == said[1] + said[3]
    assert found["formatted"].startswith("<|im_start|>user<|im_sep|>hi &lt;|im_end|> &amp;lt;|<|im_end|><|im_start|>assistant")


def test_landed_conversations(spark, small_dir):
    landed = spark.read.parquet(f"{small_dir}/conversations.parquet")
    rows = [tuple(r) for r in landed.select("conv_id", "turn", "role", "text").collect()]
    check(rows, formatted_chats(landed).collect())
