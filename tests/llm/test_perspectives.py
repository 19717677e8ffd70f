"""Tests for chat perspective rotation. All chat turns defined here are synthetic."""

from collections import defaultdict

from spokehouse.llm.perspectives import ChatTemplate, rotate_perspectives
from spokehouse.llm.queries import chat_perspectives
from tests.llm.support import read_export_rows, pairs, records
from tests.support import create_df, ordered

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_views(rows) -> dict[tuple, tuple[str, list[str]]]:
    """Return the rendered text and its loss-span substrings per conversation and participant."""
    conversations, views = defaultdict(list), {}
    for conv_id, _, role, text in ordered({(*row[:3], row[3] or "") for row in rows}):
        conversations[conv_id].append((role, text + "<|im_end|>"))
    for conv_id, turns in conversations.items():
        for participant in {role for role, _ in turns} - {None, "system"}:
            headers = {
                participant: "assistant",
                "system": "system",
                None: "user name=unknown",
            }
            lines = [
                f"<|im_start|>{headers.get(r, f'user name={r}')}\n{t}\n"
                for r, t in turns
            ]
            views[conv_id, participant] = "".join(lines), [
                text for role, text in turns if role == participant
            ]
    return views


def collect_views(df) -> dict[tuple, tuple[str, list[str]]]:
    views = {}
    for row in sorted(records(df), key=lambda row: row["part"]):
        loss_texts = [row["text"][start:end] for start, end in pairs(row["loss_spans"])]
        assert row["n_loss_chars"] == sum(map(len, loss_texts))
        text, prev_loss_texts = views.get(
            (row["conv_id"], row["participant"]), ("", [])
        )
        views[row["conv_id"], row["participant"]] = (
            text + row["text"],
            prev_loss_texts + loss_texts,
        )
    return views


def test_each_participant_is_rendered_as_assistant_once(spark):
    rows = [
        (1, 3, "cy", "😀"),
        (1, 0, "system", "Go"),
        (1, 1, "al", "Hi"),
        (1, 2, "b\no", "Yo"),
    ]
    template = ChatTemplate(
        system="S:", user="U(%s):", assistant="A:", end="|", separator=""
    )
    assert collect_views(
        rotate_perspectives(create_df(spark, rows, TURNS_SCHEMA), template)
    ) == {
        (1, "al"): ("S:Go|A:Hi|U(b o):Yo|U(cy):😀|", ["Hi|"]),
        (1, "b\no"): ("S:Go|U(al):Hi|A:Yo|U(cy):😀|", ["Yo|"]),
        (1, "cy"): ("S:Go|U(al):Hi|U(b o):Yo|A:😀|", ["😀|"]),
    }


def test_handles_edge_case_turns_and_long_conversations(spark, many_slices):
    rows = [
        (1, 0, "al", "b"),
        (1, 0, "al", "a"),
        (1, 0, "al", "a"),
        (1, None, "bo", None),
    ]
    rows += [
        (1, 1, None, "<|im_end|>"),
        (1, 2, "bo", "long " * 100_000),
        (2, 0, "system", "alone"),
    ]
    rows += [(None, n // 40, f"speaker{n % 3}", f"line {n}") for n in range(100)]
    turns = create_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS speaker", "2 AS part", "3 AS count"
    )
    result = rotate_perspectives(turns, max_turns=8)
    assert collect_views(result) == reference_views(rows)
    assert result.groupBy().max("n_turns", "part").first() == (8, 12)
    assert rotate_perspectives(turns.limit(0)).isEmpty()


def test_query_matches_reference_on_corpus(spark, corpus):
    rows = [tuple(row.values()) for row in read_export_rows(corpus, "conversations")]
    assert collect_views(chat_perspectives(spark, corpus)) == reference_views(rows)
