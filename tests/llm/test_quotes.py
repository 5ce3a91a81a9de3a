"""Messages that quote each other, all made up for the tests."""

from persona_spark.llm.quotes import link_replies


def test_replies_find_the_message_they_quote(spark):
    rows = [
        (1, "Shall we meet on Friday?"),
        (2, "Fine with me.\nOn Monday Ann wrote:\n> Shall we  meet on friday?"),
        (3, "Where?\n\n> Fine with me.\n>> Shall we meet on Friday?"),
        (4, "Shall we meet on Friday?"),  # the same question again, in another conversation
        (5, "No.\n> Shall we meet on Friday?"),
        (6, "At noon\n> Fine with me."),  # quotes the words of 2, without what 2 quotes
        (7, "> nobody wrote this"), (8, None), (9, ""), (9, "repeated id"), (None, "no id"),
    ]
    messages = spark.createDataFrame([(i, t, "user", 5, "x") for i, t in rows], "message_id long, text string, role string, depth int, own string")
    got = {r["message_id"]: r for r in link_replies(messages).collect()}
    assert {i: (r["parent_id"], r["conversation_id"], r["depth"]) for i, r in got.items()} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (None, 4, 0), 5: (4, 4, 1), 6: (2, 1, 2), 7: (None, 7, 0), 8: (None, 8, 0), 9: (None, 9, 0)}
    assert got[2]["own_text"] == "Fine with me." and got[7]["own_text"] == "" and got[2]["own"] == "x"


def test_long_conversations_and_empty_tables(spark):
    rows = [(i, f"turn {i}\n> turn {i - 1}") for i in range(40)]
    messages = spark.createDataFrame(rows, "message_id long, text string")
    assert {r["message_id"]: (r["conversation_id"], r["depth"]) for r in link_replies(messages).collect()} == {i: (0, i) for i in range(40)}
    assert link_replies(messages.limit(0)).count() == 0
