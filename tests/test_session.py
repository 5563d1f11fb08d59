"""What jobs leave in the checkpoint folder."""

from __future__ import annotations

import subprocess
import sys
import textwrap


def test_nothing_is_left_after_the_session_stops(tmp_path):
    job = """
        import sys
        from pyspark.sql import SparkSession
        from tableprep.session import materialize, scratch_path, staged

        builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
        spark = builder.config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
        rows = staged(lambda: materialize(spark.range(5)))()
        rows.write.parquet(scratch_path(spark, "export"))
        assert materialize(rows).count() == 5
        spark.stop()
    """
    subprocess.run([sys.executable, "-c", textwrap.dedent(job), str(tmp_path)], check=True, timeout=300)
    assert list(tmp_path.rglob("tableprep")) and not [p for p in tmp_path.rglob("*") if p.is_file()]
