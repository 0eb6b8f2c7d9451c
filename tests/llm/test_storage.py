"""Working tables leave nothing behind on the disks of the tasks that made them."""

from __future__ import annotations

import time
from pathlib import Path

from tideload.llm.storage import save


def test_shuffle_files_go_once_a_table_is_written(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {f for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*")}
    before = files()
    rows = spark.range(1000).repartition(4, "id")
    save(rows, "numbers")
    for _ in range(50):
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
