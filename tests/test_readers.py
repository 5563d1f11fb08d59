"""Files with records that can't be read."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from tableprep.sources.readers import read_checked

SCHEMA = T.StructType().add("id", "long").add("age", "integer").add("weight", "double").add("note", "string")


def test_json_rejects(spark, tmp_path):
    lines = {
        1: '{"id": 1, "age": 30, "weight": 1.5, "note": "fine, {really}"}',
        2: '{"id": 2, "age": "4x", "weight": "?", "note": null}',
        3: '{"id": 3, "age": 30, "weight": 2.0',
        4: '{"id": 4, "age": "", "weight": 2}',
        5: '{"id": 5, "age": 3.7}',
        None: "no object at all",
    }
    (tmp_path / "a.json").write_text("\n".join([*lines.values(), lines[2], ""]))
    rows, rejects = read_checked(spark, str(tmp_path / "a.json"), "json", SCHEMA, "id")
    assert sorted(map(tuple, rows.collect())) == [(1, 30, 1.5, "fine, {really}"), (4, None, 2.0, None)]
    assert rows.select("note").count() == 2  # whatever is read of them, the same rows are good
    got = sorted(((r.record, r.column, r.value, r.line) for r in rejects.collect()), key=repr)
    cells = [(2, "age", "4x"), (2, "age", "4x"), (3, None, None), (5, "age", "3.7"), (None, None, None)]
    assert got == sorted([(*c, lines[c[0]]) for c in cells], key=repr)


def test_csv_rejects(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,age,weight,note\n1,30,1.5,"a ""b"", c"\n2,4x,,\n3,,,\n4,5\n5,6,7,8,9\nx,1,1,1\n')
    rows, rejects = read_checked(spark, str(tmp_path / "a.csv"), "csv", SCHEMA, "id")
    assert sorted(map(tuple, rows.collect())) == [(1, 30, 1.5, 'a "b", c'), (3, None, None, None), (4, 5, None, None)]
    got = sorted((tuple(r) for r in rejects.collect()), key=repr)
    assert got == [(2, "age", "4x", "2,4x,,"), (5, None, None, "5,6,7,8,9"), (None, "id", "x", "x,1,1,1")]
    with pytest.raises(ValueError, match="3 records"):
        read_checked(spark, str(tmp_path / "a.csv"), "csv", SCHEMA, "id", fail=True)
    with pytest.raises(ValueError, match="format"):
        read_checked(spark, str(tmp_path / "a.csv"), "text", SCHEMA, "id")
