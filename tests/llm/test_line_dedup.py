import random

from plantmart.llm.line_dedup import LineRuns, _sorted_buckets, dedup_lines

SCHEMA = "doc_id bigint, text string, line string, row int"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))


def expected(rows):
    owner = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(owner.get(key(line), doc), doc)
    return sorted((doc, "\n".join(line for line in (text or "").split("\n") if len(key(line)) < 10 or owner[key(line)] == doc),
                   (text or "").count("\n") + 1) for doc, text in rows)


def test_same_as_a_scan_in_order(spark):
    draw = random.Random(2)
    pool = [f"a line of number {i}" for i in range(30)] + ["short", "", "  A LINE OF NUMBER 3\t", "Élan of ÉCLAIRS", "élan of éclairs", "x\x0b" * 8]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randrange(1, 9)))) for i in draw.sample(range(1000), 60)]
    rows += [(2000, None), (2001, ""), (2002, "\n\n"), (2003, "one line repeated\none line repeated"), (2004, "ONE line repeated"), rows[0]]
    for batches, fanout in ((6, 2), (1, 3)):
        found = dedup_lines(spark.createDataFrame([(*r, "", 1) for r in rows], SCHEMA), batches=batches, fanout=fanout, buckets=3).collect()
        assert sorted((r.doc_id, r.text, r.n_lines) for r in found) == expected(rows)
        assert all(r.n_dropped <= r.n_lines for r in found)


def test_empty_table_and_missing_ids(spark):
    assert dedup_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "the very same line", "", 1), (1, "the very same line", "", 1)]
    found = {r.doc_id: (r.text, r.n_dropped) for r in dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {None: ("the very same line", 0), 1: ("", 1)}


def test_merges_of_runs_need_no_sort_and_leave_no_tables(spark, scratch):
    runs = LineRuns(spark, scratch, 3, 2)
    keys = spark.range(1000).selectExpr("id AS key1", "id * 7 AS key2", "id")
    for start in (0, 500):
        runs.add(keys.where(f"id >= {start}"))
    assert runs.keys().count() == 1000
    with _sorted_buckets(spark):
        first, second = (spark.table(name) for name in runs.tables)
        plan = first.join(second.hint("merge"), ["key1", "key2"], "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and " Sort " not in plan and "Exchange" not in plan
    runs.forget()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]
