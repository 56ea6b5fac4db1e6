"""Vectors and tool calls on small made-up rows."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

from vitrine.llm.toolcalls import format_tool_calls
from vitrine.llm.vectors import Projections, link_near_vectors, met_before


def test_near_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 32))
    rows = np.vstack([base, base[:20] + rng.normal(size=(20, 32)) * 0.1, base[:10] + rng.normal(size=(10, 32)) * 0.2, base[:3]])
    rows = rows.astype(np.float32).astype(np.float64)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    group = list(range(len(rows)))
    for i, j in zip(*np.nonzero(near)):
        a, b = group[i], group[j]
        group = [min(a, b) if g in (a, b) else g for g in group]
    odd = [(100, None), (101, [0.0] * 32), (102, [float("nan")] * 32), (103, [None] * 32), (104, []), (105, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)] + odd, "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_near_vectors(table).collect()}
    want = {i: (int(near[i].sum()) - 1, group[i], group[i] == i) for i in range(len(rows))}
    assert found == want | {i: (0, i, True) for i, _ in odd}
    assert link_near_vectors(table.limit(0)).count() == 0


def test_near_vectors_of_every_length(spark):
    rng = np.random.default_rng(1)
    rows, near = [], {}
    for size in (1, 2, 24, 48):
        base = rng.normal(size=(30, size))
        group = np.vstack([base, base + rng.normal(size=base.shape) * 0.15]).astype(np.float32).astype(np.float64)
        units = group / np.linalg.norm(group, axis=1, keepdims=True)
        near |= {len(rows) + i: int(n) - 1 for i, n in enumerate((units @ units.T >= 0.95).sum(1))}
        rows += [(len(rows) + i, v.tolist()) for i, v in enumerate(group)]
    rows.append((len(rows), [1e200, 0.0, 0.0]))  # its square is no finite number
    rows.append((len(rows), [1e-200, 0.0, 0.0]))
    found = {r.vec_id: r.n_links for r in link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == near | {len(rows) - 2: 1, len(rows) - 1: 1}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # made-up conversation
    calls = "array<struct<id: string, name: string, arguments: string, after: array<string>>>"
    rows = [(1, 0, "user", "hi", None, None),
            (1, 1, "assistant", None, [("b", "add", '{"y": 2, "x" : 1}', ["a"]), ("a", "add", '{"x": "1"}', [])], None),
            (1, 2, "tool", "3", None, "b"), (1, 3, "tool", "1", None, "a"), (1, 4, "tool", "?", None, "z"),
            (1, 5, "assistant", None, [("c", "add", "{", ["c"]), ("d", "none", "{}", [])], None), (None, None, None, None, None, None)]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, calls {calls}, call_id string")
    schemas = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "number", True)], "name string, field string, type string, required boolean")
    found = format_tool_calls(messages, schemas).where("conv_id = 1").orderBy("at_turn", "level", "place").collect()
    lines = [json.loads(r.line) for r in found if '"id"' in r.line]
    assert [x["id"] for x in lines] == ["a", "b", "c", "d"] and [x.get("result") for x in lines] == ["1", "3", None, None]
    by_id = {json.loads(r.line).get("id"): (r.line, r.problems) for r in found}
    assert by_id["b"] == ('{"arguments":{"x":1,"y":2},"id":"b","name":"add","result":"3"}', [])
    assert by_id["a"][1] == ["missing argument y", "wrong type of x"]
    assert "depends on itself" in by_id["c"][1] and "arguments are no JSON" in by_id["c"][1]
    assert by_id["d"][1] == ["unknown tool", "no result"]
    assert sum(r.problems == ["result without a call"] for r in found) == 1
    assert format_tool_calls(messages.limit(0), schemas).count() == 0


def test_every_result_of_a_call_is_kept(spark):
    # made-up conversation
    calls = "array<struct<id: string, name: string, arguments: string, after: array<string>>>"
    rows = [(1, 1, "assistant", None, [("a", "add", "{}", [])], None), (1, 1, "tool", "1116", None, "a"), (1, 1, "tool", "1802", None, "a"),
            (1, 1, "tool", "1116", None, "a"), (1, 2, "tool", "1116", None, "a"), (1, 3, "tool", None, None, "a"), (1, 4, "tool", "?", None, "z")]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, calls {calls}, call_id string")
    schemas = spark.createDataFrame([("add", "x", "number", False)], "name string, field string, type string, required boolean")
    found = sorted((r.at_turn, r.level, r.line, r.problems) for r in format_tool_calls(messages, schemas).collect())
    further = ["further result for a call"]
    assert found == [(1, 0, '{"call_id":"a","content":"1802","role":"tool"}', further), (1, 0, '{"role":"assistant"}', []),
                     (1, 1, '{"arguments":{},"id":"a","name":"add","result":"1116"}', []),
                     (2, 0, '{"call_id":"a","content":"1116","role":"tool"}', further), (3, 0, '{"call_id":"a","role":"tool"}', further),
                     (4, 0, '{"content":"?","role":"tool"}', ["result without a call"])]


def test_a_pair_of_one_block_is_compared_once():
    units = np.random.default_rng(3).normal(size=(300, 16))
    units[[5, 40, 299]] = units[0]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    lines, compared = Projections(300, 0.95, 0.999), []
    count = lines.collisions
    lines.collisions = lambda x, y: (compared.append(x.shape[1] * y.shape[1]), count(x, y))[1]
    once = lines.links(units, units)
    assert sum(compared) < 0.75 * 300 ** 2
    assert {*zip(*np.nonzero(once))} == {(0, 5), (0, 40), (0, 299), (5, 40), (5, 299), (40, 299)}
    assert (np.triu(lines.links(units, units.copy()), 1) == once).all()


def test_earlier_meetings_of_pairs():
    a, b = pa.array([[0, 4, 9], [], [7]], pa.list_(pa.int32())), pa.array([[4, 7], [9]], pa.list_(pa.int32()))
    x, y = np.array([0, 0, 1, 2]), np.array([0, 1, 0, 0])
    assert met_before(a, b, 9, x, y).tolist() == [True, False, False, True]
    assert met_before(a, b, 4, x, y).tolist() == met_before(a, b, 0, x, y).tolist() == [False] * 4
