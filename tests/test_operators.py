"""Generic operators on small hand-built frames."""

import contextlib
import io

from pyspark.sql import functions as F

from depotlens.operators import hierarchy, joins, unions, windows


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_union_tagged_pads_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 5)], "k int, b int")
    out = unions.union_tagged({"A": a, "B": b}, "part")
    assert _rows(out, "part", "k", "a", "b") == [("A", 1, "x", None), ("B", 2, None, 5)]


def test_union_then_sum_merges_facts_by_zero_padding(spark):
    sales = spark.createDataFrame([("i1", 3), ("i2", 1)], "item string, sold int")
    returns = spark.createDataFrame([("i1", 1), ("i3", 2)], "item string, returned int")
    out = unions.union_then_sum([sales, returns], ["item"])
    assert _rows(out, "item", "sold", "returned") == [("i1", 3, 1), ("i2", 1, 0), ("i3", 0, 2)]


def test_union_with_fallback_only_fills_missing_keys(spark):
    primary = spark.createDataFrame([("i1", "SALES")], "item string, source string")
    fallback = spark.createDataFrame([("i1", "RECEIPT"), ("i2", "RECEIPT")], "item string, source string")
    out = unions.union_with_fallback(primary, fallback, ["item"])
    assert _rows(out, "item", "source") == [("i1", "SALES"), ("i2", "RECEIPT")]


def test_membership_flag_marks_keys_in_the_member_set(spark):
    df = spark.createDataFrame([("c1",), ("c2",)], "customer string")
    members = spark.createDataFrame([("c1",), ("c1",)], "key string")
    out = joins.membership_flag(df, members, df["customer"], "key", "is_key_account")
    assert _rows(out, "customer", "is_key_account") == [("c1", True), ("c2", False)]


def test_alternate_key_prefers_the_current_code(spark):
    values = spark.createDataFrame([("A",), ("OLD-B",), ("B",), ("Z",)], "wh string")
    master = spark.createDataFrame([("A", "B"), ("B", "OLD-B")], "code string, old string")
    out = joins.alternate_key_match(values, "wh", master, "code", "old", "resolved", "how")
    assert _rows(out, "wh", "resolved", "how") == [
        ("A", "A", "CODE"), ("B", "B", "CODE"), ("OLD-B", "B", "OLD_CODE"), ("Z", None, None)]


def test_group_total_keeps_null_keys_together(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("t", 5)], "trip string, v int")
    out = windows.group_total(df, ["trip"], "v", "total")
    assert _rows(out, "trip", "v", "total") == sorted([(None, 1, 3), (None, 2, 3), ("t", 5, 5)], key=repr)


def test_full_join_coalesce_aligns_null_keys(spark):
    a = spark.createDataFrame([("i", None, 1)], "item string, wh string, x int")
    b = spark.createDataFrame([("i", None, 2), ("j", "w", 3)], "item string, wh string, y int")
    out = joins.full_join_coalesce(a, b, ["item", "wh"])
    assert _rows(out, "item", "wh", "x", "y") == sorted([("i", None, 1, 2), ("j", "w", None, 3)], key=repr)


def test_running_total_per_key(spark):
    df = spark.createDataFrame([("k", 1, 5), ("k", 2, -2), ("m", 1, 1)], "key string, month int, v int")
    out = windows.running_total(df, ["key"], ["month"], "v", "stock")
    assert _rows(out, "key", "month", "stock") == [("k", 1, 5), ("k", 2, 3), ("m", 1, 1)]


def test_top1_per_key_limits_rows_before_the_shuffle(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b"), ("m", 1, "c")], "key string, n int, v string")
    out = windows.top1_per_key(df, ["key"], [F.col("n").desc()])
    assert _rows(out, "key", "v") == [("k", "b"), ("m", "c")]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        out.explain()
    assert "WindowGroupLimit" in plan.getvalue() and "Partial" in plan.getvalue()


def test_tree_operators_match_brute_force(spark):
    """Cycles of 1 to 9 members, one with a tree below it, and a deep chain."""
    from depotlens.operators.hierarchy import cycle_members, roots, subtree_totals

    for sizes in ([4], range(1, 10)):
        parent = {f"c{n}-{i}": f"c{n}-{(i + 1) % n}" for n in sizes for i in range(n)}
        cyclic = {node: (int(node[1]), f"{node[:3]}0") for node in parent}
        parent |= {"x": "c4-1", "y": "x"}
        nodes = spark.createDataFrame([*parent.items()], "_id string, _parent string")
        assert {r["_id"]: (r["cycle_size"], r["cycle_id"]) for r in cycle_members(nodes).collect()} == cyclic
        assert all(r["_root"] is None and r["depth"] is None for r in roots(nodes).collect())
    parent = {f"n{i:03d}": f"n{i - 1:03d}" if i else None for i in range(150)} | {"a": "n000", "b": "a", "z": None}
    nodes = spark.createDataFrame([(i, p, 2) for i, p in parent.items()], "_id string, _parent string, hours int")

    def line(node):
        return [node] + (line(parent[node]) if parent[node] else [])

    assert {r["_id"]: (r["_root"], r["depth"]) for r in roots(nodes).collect()} == {
        n: (line(n)[-1], len(line(n)) - 1) for n in parent}
    below = {n: sum(n in line(m) for m in parent) for n in parent}
    assert {r["_id"]: (r["nodes"], int(r["total"])) for r in subtree_totals(nodes, "hours").collect()} == {
        n: (size, 2 * size) for n, size in below.items()}


def test_descendants_read_the_links_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        read.add(1)
        return name

    chain = spark.createDataFrame([("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "d")], "name string, _parent string")
    seeds = spark.createDataFrame([("r", "a")], "request string, _id string")
    out = hierarchy.descendants(chain.select(counted("name").alias("_id"), "_parent"), seeds, "request")
    assert _rows(out, "_id", "depth") == [("a", 0), ("b", 1), ("c", 2), ("d", 3), ("e", 4)]
    assert read.value <= 5
