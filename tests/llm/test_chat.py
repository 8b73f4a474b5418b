"""Tests for chat window round trips, token budgets and loss masks. All turns here are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from hoopmart.llm import chat, chat_audit, chat_template, queries
from hoopmart.operators import joins
from hoopmart.session import create_small_df
from tests.llm import brute_force, made_up
from tests.llm.tables import assert_rows, stored_rows

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = st.lists(
    st.sampled_from([*chat_template.MARKERS, *"\\<>[]/s\n😀", "INST"])
).map("".join)


def digests(report_df):
    return report_df.drop("formatted_chars", "n_windows")


def make_conversation(conv_id: int, n_turns: int) -> list[tuple]:
    roles = ["assistant", "user"]
    turns = [
        (conv_id, n, roles[n % 2], made_up.generate_text(n, 1 + n % 7))
        for n in range(1, n_turns)
    ]
    return [(conv_id, 0, "system", "Be brief."), *turns]


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["user", "assistant"]) | FRAGMENTS, FRAGMENTS))
)
def test_text_and_role_cannot_inject_turns(turns):
    formatted = "".join(
        part for turn in turns for part in chat_template.format_turn_parts(*turn)
    )
    assert chat_template.parse_turns(chat_template.BOS_TOKEN + formatted) == turns


def test_sample_conversations_round_trip(spark, sample_tables):
    rows = stored_rows(
        sample_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    report_df = queries.chat_round_trip(
        queries.read_table(spark, sample_tables, "conversations")
    )
    assert_rows(digests(report_df), brute_force.chat_digests(rows))


def test_edge_case_and_empty_tables_round_trip(spark):
    rows = [
        (1, 0, "system", "Only a system turn"),
        (2, None, "assistant", "last"),
        (2, 5, "assistant", "tie b\\"),
        (2, 5, "assistant", "tie a</s>"),
        (2, 5, "assistant", "tie a</s>"),
        (2, -1, None, None),
        (2, 3, "system", "late"),
        (3, 0, "tool[/ROLE]", ""),
        (3, 1, "assistant", None),
        (4, 0, "system", made_up.generate_text(1, 3000)),
        (4, 1, "assistant", "x" * 300_000),
        (4, 2, "assistant", "😀"),
        (None, 0, "user", "no conversation"),
        (None, None, None, None),
    ]
    df = create_small_df(spark, rows, CHAT_SCHEMA).selectExpr(
        "*", "1 as position", "2 as segment"
    )
    assert_rows(digests(queries.chat_round_trip(df)), brute_force.chat_digests(rows))
    assert_rows(queries.chat_round_trip(df.limit(0)), [])


def test_skewed_conversation_is_split_across_partitions_within_token_budget(
    spark, monkeypatch, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(joins, "MIN_SHARE_ROWS", 100)
    rows = (
        make_conversation(1, 1000) + make_conversation(2, 50) + make_conversation(3, 51)
    )
    tokenizer = chat.load_tokenizer()
    budget = chat.WindowBudget(120, history_turns=2, history_tokens=40)
    df = create_small_df(spark, rows, CHAT_SCHEMA)
    windows_df = chat.format_windows(df, tokenizer, budget, segment_turns=50).cache()
    assert_rows(
        digests(chat_audit.compute_conversation_digests(windows_df)),
        brute_force.chat_digests(rows),
    )
    partition_ids_df = (
        windows_df.filter("conv_id = 1").selectExpr("spark_partition_id()").distinct()
    )
    assert partition_ids_df.count() > 4

    expected_turns = [row[2:] for row in make_conversation(1, 1000)]
    later_windows = windows_df.filter("conv_id = 1 and first_turn > 1").collect()
    assert {window.n_repeated for window in later_windows} >= {2, 3}
    for window in later_windows:
        system_turn, *turns = chat_template.parse_turns(window.text)
        assert system_turn == expected_turns[0] and window.n_repeated <= 3
        assert (
            turns
            == expected_turns[window.first_turn - window.n_repeated :][: len(turns)]
        )
        assert len(window.token_ids) <= budget.tokens and not window.over_budget
        assert tokenizer.decode(window.token_ids) == window.text
        loss_texts = [
            tokenizer.decode(window.token_ids[a:b]) for a, b in window.loss_token_spans
        ]
        assert loss_texts == [window.text[a:b] for a, b in window.loss_spans]


def test_long_and_short_conversations_round_trip_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_SHARE_ROWS", 10)
    duplicates = [(4, None, "assistant", "Again")] * 30
    rows = (
        make_conversation(None, 40)
        + make_conversation(1, 4)
        + make_conversation(2, 5)
        + make_conversation(3, 1)
        + duplicates
    )
    df = create_small_df(spark, rows, CHAT_SCHEMA)
    windows_df = chat.format_windows(df, chat.load_tokenizer(), segment_turns=4)
    assert_rows(
        digests(chat_audit.compute_conversation_digests(windows_df)),
        brute_force.chat_digests(rows),
    )


def test_oversized_turn_is_flagged_and_loss_mask_can_include_stop_token(spark):
    rows = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "word " * 50),
        (1, 2, "assistant", "Bye"),
    ]
    df = create_small_df(spark, rows, CHAT_SCHEMA)
    tokenizer = chat.load_tokenizer()
    windows_df = chat.format_windows(
        df, tokenizer, chat.WindowBudget(20), learn_stop=True
    )
    _, oversized, last = windows_df.orderBy("first_turn").collect()
    assert oversized.over_budget and not last.over_budget
    assert [last.text[start:stop] for start, stop in last.loss_spans] == ["Bye</s>"]
