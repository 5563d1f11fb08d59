"""Survey prevalence jobs against DuckDB, golden rows and boundary cases."""

from __future__ import annotations

import os
import tempfile

import pytest

from tableprep.functions.numeric import percent_half_up


def test_percent_rounding_and_text(spark):
    df = spark.createDataFrame([(22928, 97158), (3853245, 32106924), (1, 32), (0, 5)], "c long, t long")
    got = [r[0] for r in df.select(percent_half_up("c", "t").cast("string")).collect()]
    assert got == ["23.6", "12.0", "3.13", "0.0"]
