"""Replies that quote only a part of a message, or words that several messages hold."""

from __future__ import annotations

from tabulon.llm.quotes import link_replies


def test_partial_and_repeated_quotes(spark):
    # Made-up mail.
    mail = [
        (1, "Hello Kim,\n\nThe first plan is ready. Please read it\nbefore noon.\n\nThe second plan needs a week.\n\nRegards\nAlex"),
        (2, "> The second plan needs a week.\nToo long."),
        (3, "> Hello Kim,\n>\n> The first plan is ready. Please read it\n> before noon.\nI will.\n> The second plan needs a week.\nFine."),
        (4, "> The first plan is ready.\nGood.\n> Please read it before noon.\nDone."),
        (5, "Shall we start?"),
        (6, "> Shall we start?\nYes."),
        (7, "Shall we invite Robin?"),
        (8, "> Shall we invite Robin?\nYes."),
        (9, ">> Shall we invite Robin?\n> Yes.\nGood idea."),
        (10, "Hello Kim,\n\nlunch?"),
        (11, "> Hello Kim,\n>\n> The first plan is ready.\nStill true?"),
        (12, "> nobody wrote this\nHm."),
    ]
    messages = spark.createDataFrame([("a", *m) for m in mail], "conv_id string, turn bigint, text string")
    got = {r["message_id"]: r["reply_to"] for r in link_replies(messages).collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: 1, 5: None, 6: 5, 7: None, 8: 7, 9: 8, 10: None, 11: 1, 12: None}
