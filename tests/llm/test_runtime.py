"""Tests for distributing files to executors."""

import time
import uuid

from listingworks.llm.runtime import share_file
from listingworks.parallel import run_concurrently


def test_concurrent_jobs_add_shared_file_once(spark, monkeypatch):
    original_add_file = spark.sparkContext.addFile
    added_paths = []
    content = uuid.uuid4().bytes

    def add_file_with_delay(path):
        added_paths.append(path)
        time.sleep(1)
        original_add_file(path)

    monkeypatch.setattr(spark.sparkContext, "addFile", add_file_with_delay)
    file_names = run_concurrently(
        spark, *[lambda: share_file(spark, content, ".bin")] * 3
    )
    assert len(added_paths) == 1 and len(set(file_names)) == 1
