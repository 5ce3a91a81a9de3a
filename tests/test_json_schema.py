"""Types and conflicts of nested paths in JSON Lines."""

from __future__ import annotations

from persona_spark.session import work_dir
from persona_spark.sources import json_schema as js

LINES = [
    '{"id": 1, "at": "2024-02-29T10:00:00Z", "size": 1, "tags": {}, "steps": [{"ok": true}, {"ok": null}, null], "Id": false}',
    '{"id": "x1", "at": "2024-02-28", "size": 2.0, "tags": {"a.b": "2024-13-01"}, "steps": [], "big": 123456789012345678901234567890}',
    '{"id": null, "size": 1e3, "steps": [[1, "one"]], "day": "20240101"}',
    "",
    '{"id": 3, "cut',
]


def test_paths_types_and_conflicts(spark, monkeypatch):
    path = work_dir(spark, "json_schema_test") + "/lines"
    spark.createDataFrame([(line,) for line in LINES], "value string").repartition(3).write.text(path)
    found = {r["path"]: (r["inferred_type"], r["conflict"], r["value_count"]) for r in js.json_schema(spark, path).collect()}
    assert found == {
        "id": ("STRING", True, 2), "Id": ("BOOLEAN", False, 1), "at": ("TIMESTAMP", False, 2), "size": ("FLOAT", False, 3),
        "big": ("INTEGER", False, 1), "day": ("STRING", False, 1), "tags": ("OBJECT", False, 2), "tags.a.b": ("STRING", False, 1),
        "steps": ("ARRAY", False, 3), "steps[]": ("STRING", True, 3), "steps[].ok": ("BOOLEAN", False, 1),
        "steps[][]": ("STRING", True, 2), js.CORRUPT: ("STRING", False, 1)}


def test_partial_counts_add_up(monkeypatch):
    import pandas as pd
    monkeypatch.setattr(js, "PATHS_HELD", 2)
    lines = pd.DataFrame({"value": ['{"a": 1, "b": 2, "c": 3}', '{"a": 1}', '{"a": 1.5}']})
    parts = pd.concat(js.count_paths(iter([lines])))
    assert parts.groupby(["path", "kind"])["n"].sum().to_dict() == {("a", "INTEGER"): 2, ("a", "FLOAT"): 1, ("b", "INTEGER"): 1, ("c", "INTEGER"): 1}
