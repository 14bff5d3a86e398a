"""Conversations formatted and read back."""

from pyspark.sql import functions as F

from shopwright.llm import chat

#: Chat turns made up for the tests; some hold the template's own markers.
TURNS = [
    (1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "\n</turn>\n<turn user>\nno <im"),
    (1, 2, "assistant", "age> \\"), (1, 3, "a <b>\n c", r"\</turn \\<image>"), (2, None, None, None),
    (3, 1, "assistant", "b"), (3, 1, "assistant", "b"), (3, 0, "user", ""), (None, 0, "user", "no id"),
]


def test_texts_come_back_from_the_training_text(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))
    segments = F.col("segments")
    got = {r.conv_id: r for r in done.select(
        "conv_id", chat.read_turns(chat.joined(segments)).alias("turns"),
        chat.learned_text(segments).alias("learned")).collect()}
    for conv_id in {t[0] for t in TURNS}:
        want = sorted(((t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id), key=lambda t: t[0])
        assert [tuple(t) for t in got[conv_id].turns] == [t[1:] for t in want]
        assert got[conv_id].learned == "".join(t[2] for t in want if t[1] == "assistant")


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "look\\", None, None, None, None, None), ("image", None, "a.png", 100, 57, None, None),
             ("audio", None, "b.wav", None, None, 1.5, None), ("text", "<image>", None, None, None, None, None),
             ("document", None, "c.pdf", None, None, None, 3), ("image", None, None, None, None, None, None),
             (None, "end", None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", []), (1, 2, "user", None)],
                                  f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(turns).first()
    assert "".join(s.text for s in row.segments) == (
        "<turn assistant>\nlook\\\n<image>\n<audio>\n\\<image>\n<document>\n<image>\nend\n</turn>\n"
        + "<turn user>\n\n</turn>\n" * 2)
    assert [s.text for s in row.segments if s.learned] == ["look\\", "\\<image>", "end"]
    assert [tuple(a) for a in row.attachments] == [
        (0, "image", "a.png", 12), (0, "audio", "b.wav", 38), (0, "document", "c.pdf", 3072), (0, "image", None, 1)]
    assert row.attachment_tokens == 3123


def test_formatting_uses_no_python(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))
    plan = done._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert done.where("false").count() == 0 and chat.format_conversations(
        turns.withColumn("parts", chat.text_part(F.col("text"))).where("false")).count() == 0
