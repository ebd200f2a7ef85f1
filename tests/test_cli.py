"""The command line runs a query into Parquet, explains it, and runs a batch job."""

from __future__ import annotations

import os
import tempfile

from salesmart.__main__ import main
from tests.conftest import sf_dir


def test_query_explain_and_job(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top_regions")
    main(["query", "top_regions", sf_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == 5
    main(["explain", "monthly_summary", sf_dir("sf0.001")])
    assert "BroadcastHashJoin" in capsys.readouterr().out
    dst = tempfile.mkdtemp(prefix="cli-silver-")
    main(["bronze-to-silver", sf_dir("sf0.001"), dst])
    assert os.path.isdir(os.path.join(dst, "sales"))
