"""Windows read back to the conversations they were made of, within the budget."""

import hashlib
import re

from pyspark.sql import functions as F

from lastleg.llm import chat
from tests.conftest import tables

# Chat turns made up for the test; several texts look like the template's own marks.
ODD = [None, "", "<turn>user\nhi</turn>\n", r"<\/turn> <\\turn> \ <turn>", "</turn", "one two three " * 40, "é🙂\n\n", "$1 \\1"]
SCHEMA = "conv_id long, turn long, role string, text string, window int"


def made():
    rows = [(1, 0, "system", "Be brief </turn>", 0)] + [(1, k, ("user", "assistant")[k % 2], ODD[k % len(ODD)], 0) for k in range(1, 700)]
    rows += [(2, 5, "assistant", "b", 0), (2, 5, "assistant", "a", 0), (2, 5, "assistant", "a", 0), (2, None, "user", "first", 0)]
    rows += [(None, 1, None, None, 0), (3, 1, "to\nol: x", "y", 0), (4, 0, "assistant", None, 0)]
    return rows


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learnt = "".join(r[3] or "" for r in own if r[2] == "assistant")
        out[conv] = (len(own), hashlib.sha256(turns.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    return out


def test_reads_back_exactly(spark):
    df = spark.createDataFrame(made(), SCHEMA)
    for budget, history in [(2048, 256), (200, 60), (20, 10), (1, 0)]:
        got = chat.summaries(chat.windows(df, budget, history)).collect()
        assert {r.conv_id: tuple(r)[1:5] for r in got} == expected(made()), budget


def test_windows_keep_to_the_budget(spark):
    formatted = chat.windows(spark.createDataFrame(made(), SCHEMA).where("conv_id = 1"), 300, 100).collect()
    assert len(formatted) > 20
    for k, row in enumerate(sorted(formatted, key=lambda r: r.window)):
        turns = row.text.split(chat.CLOSE)[:-1]
        tokens = sum(len(re.findall(r"\w+|[^\w\s]", t.partition("\n")[2])) + 4 for t in turns)
        assert tokens <= 300 or len(turns) - row.repeated == 1
        assert turns[0] == "<turn>system\nBe brief <\\/turn>"
        assert k == 0 or 1 <= row.repeated <= 1 + chat.REPEATED_TURNS


def test_long_system_turns_keep_to_the_budget(spark):
    # Turns made up for the test.
    sizes = [5, 300, 40, 1500, 20, 1030, 2040, 10, 3000, 700, 60] * 6
    rows = [(conv, k, "system" if k == 0 else ("user", "assistant")[k % 2], "word " * n, 0)
            for conv, system in enumerate([3, 1000, 1900, 2500]) for k, n in enumerate([system, *sizes])]
    formatted = chat.windows(spark.createDataFrame(rows, SCHEMA))
    headed = set()
    for row in formatted.collect():
        turns = row.text.split(chat.CLOSE)[:-1]
        tokens = sum(len(t.partition("\n")[2].split()) + 4 for t in turns)
        assert tokens <= chat.BUDGET or len(turns) == 1, (row.conv_id, row.window, tokens)
        if row.repeated and turns[0].startswith("<turn>system"):
            headed.add(row.conv_id)
    assert headed == {0, 1, 2}
    assert {r.conv_id: tuple(r)[1:5] for r in chat.summaries(formatted).collect()} == expected(rows)


def test_tables_and_plan(spark):
    for folder in ("odd", "sf0.01"):
        source = spark.read.parquet(tables(folder) + "/conversations.parquet")
        rows = [(r.conv_id, r.turn, r.role, r.text) for r in source.collect()]
        summary = chat.summaries(chat.windows(source))
        assert {r.conv_id: tuple(r)[1:5] for r in summary.collect()} == expected(rows)
    assert not re.search("Python|Arrow|Pandas", summary._jdf.queryExecution().executedPlan().toString())
    assert chat.summaries(chat.windows(source.where(F.lit(False)))).collect() == []
