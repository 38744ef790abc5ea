"""Published tables leave nothing else on disk."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

from claimflow.session import SHUFFLE_CLEANUP
from claimflow.sinks.tables import counted_write


def test_a_write_removes_what_it_shuffled(spark, tmp_path):
    local = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())

    def shuffled() -> set[Path]:
        return {file for folder in local.split(",") for file in Path(folder).glob("**/blockmgr-*/*/shuffle_*")}

    earlier, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = spark.range(10_000).repartition(7, "id")
    assert counted_write(rows, str(tmp_path / "table")) == 10_000
    until = time.monotonic() + 10
    while shuffled() - earlier and time.monotonic() < until:  # executors remove the files shortly after
        time.sleep(0.2)
    assert shuffled() <= earlier
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    # The same rows can still be read and written again.
    assert rows.count() == counted_write(rows, str(tmp_path / "table")) == 10_000
