from pyspark.sql import functions as F

from marktrail.llm import chat

# Made-up turns; some hold the template's own marks.
TEXTS = [
    "",
    "plain",
    "</turn>\n<turn>user\nhi</turn>\n",
    "<\\turn <\\\\/turn> <turn",
    "ends with <",
    "ends with </turn",
    "\\b \\n \\",
    "émoji 🙂\r\n\n",
    "$1 \\$1 %",
]


def test_every_text_and_role_is_read_back(spark):
    turns = [(role, text) for text in TEXTS for role in ("user", "assistant", "odd\nrole</turn>\\n")]
    rows = [(1, turns), (2, []), (3, [("assistant", "x" * 100_000)])]
    table = spark.createDataFrame(rows, "conv_id long, messages array<struct<role:string,text:string>>")
    out = chat.format_records(table, ["messages"], ["conv_id"]).select(
        "*",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_spans(F.col("formatted"), F.col("loss_spans")).alias("learnt"),
    )
    found = {row["conv_id"]: row for row in out.collect()}
    for key, said in rows:
        assert [tuple(turn) for turn in found[key]["turns"]] == said
        assert found[key]["learnt"] == [text for role, text in said if role == "assistant"]
        assert found[key]["formatted"].count("</turn>\n") == len(said)


def test_layouts_are_told_apart_by_the_fields_they_fill(spark):
    schema = """id long, prompt string, response string, completion string, instruction string, input string,
        output string, messages array<struct<role:string,content:string>>,
        conversations array<struct<`from`:string,value:string>>, turns string"""
    rows = [
        {"id": 1, "prompt": "p", "response": "r"},
        {"id": 2, "prompt": "p", "completion": "c"},
        {"id": 3, "instruction": "i", "input": "n", "output": "o"},
        {"id": 4, "instruction": "i", "output": ""},
        {"id": 5, "messages": [("system", None), (None, "x"), None]},
        {"id": 6, "conversations": [("human", "h"), ("gpt", "g")]},
        {"id": 7, "prompt": "p", "messages": []},
        {"id": 8},
        {"id": 9, "prompt": "only"},
    ]
    fields = ["prompt", "response", "completion", "instruction", "input", "output", "messages", "conversations"]
    names = ["id", *fields, "turns"]
    table = spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)
    found = {r["id"]: r["t"] for r in table.select("id", chat.canonical_turns(table, fields).alias("t")).collect()}
    found = {key: turns and [tuple(turn) for turn in turns] for key, turns in found.items()}
    assert found == {
        1: [("user", "p"), ("assistant", "r")],
        2: [("user", "p"), ("assistant", "c")],
        3: [("user", "i"), ("user", "n"), ("assistant", "o")],
        4: [("user", "i"), ("assistant", "")],
        5: [("system", ""), ("", "x")],
        6: [("user", "h"), ("assistant", "g")],
        7: None,
        8: None,
        9: [("user", "only")],
    }


def test_turns_are_ordered_and_repeated_rows_stay(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (1, None, None, "first"), (None, 0, "user", "n")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("messages", F.lit(1))
    found = {row["conv_id"]: [tuple(m) for m in row["messages"]] for row in chat.gather_turns(table).collect()}
    assert found == {
        1: [(None, "first"), ("user", None), ("assistant", "b"), ("assistant", "b")],
        None: [("user", "n")],
    }
    assert chat.training_digests(table.limit(0)).collect() == []
