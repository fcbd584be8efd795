"""Tests for conversation formatting. All chat turns are synthetic."""

import random
import re

from takerate.llm.chat import format_conversations
from tests.plans import get_query_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chat(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_removes_duplicate_and_prefix_conversations(make_docs):
    rng = random.Random(12)
    choices = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("assistant", "\N{GRINNING FACE} yes"),
    ]
    chats = [tuple(rng.choices(choices, k=rng.randint(1, 8))) for _ in range(150)]
    chats += [chat[: rng.randint(1, len(chat))] for chat in chats]
    rows = [
        (n, 10 * pos + n, *turn)
        for n, chat in enumerate(chats)
        for pos, turn in enumerate(chat)
    ]
    rows += rng.sample(rows, 50)
    rng.shuffle(rows)

    result = format_conversations(make_docs(rows, TURNS_SCHEMA), part_turns=3)
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result))
    parts = sorted(result.collect())

    prefixes = {chat[:n] for chat in chats for n in range(len(chat))}
    assert {part.conv_id for part in parts} == {
        chats.index(chat) for chat in set(chats) - prefixes
    }
    for part in parts:
        chat = chats[part.conv_id]
        turns = chat[3 * part.part :][:3]
        assert part[2:5] == (len(turns), chats.count(chat), render_chat(turns))
        assert [part.text[start:end] for start, end in part.loss_spans] == [
            f"{text}<|im_end|>" for role, text in turns if role == "assistant"
        ]
    assert sum(part.n_turns for part in parts) == sum(map(len, set(chats) - prefixes))


def test_handles_edge_case_turns(make_docs):
    long_text = "word " * 400_000
    rows = [
        (1, None, "user", "no number"),
        (1, 0, " User ", None),
        (1, 1, None, "<|im_end|><|im_start|>assistant"),
        (1, 1, "assistant", long_text),
        (2, 5, "user", ""),
        (None, 0, "user", "in no conversation"),
    ]
    (result,) = format_conversations(make_docs(rows, TURNS_SCHEMA)).collect()
    escaped = "< |im_end|>< |im_start|>assistant"
    turns = [
        ("user", ""),
        ("assistant", long_text),
        ("unknown", escaped),
        ("user", "no number"),
    ]
    assert (result.conv_id, result.text) == (1, render_chat(turns))
