"""Erasing accounts leaves nothing of them and everything of others."""

import os
from collections import Counter

from basketry.plans import erasure
from tests.oracle import data_dir


def test_second_run_erases_nothing(spark):
    root, accounts = data_dir("odd"), [1, 2, 3, 999_999]
    erased = erasure.erase_accounts(spark, root, accounts)
    gone = {(r.table_name, r.record_id) for r in erased.collect()}
    assert {name for name, _ in gone} >= {"users", "session_events"}
    written = os.path.dirname(erased.inputFiles()[0]).rpartition("/")[0]
    for name in erasure.TABLES:
        key = "user_id" if name == "users" else "seq"
        before = Counter(map(str, (r for r in spark.read.parquet(f"{root}/{name}.parquet").collect()
                                   if (name, r[key]) not in gone)))
        assert Counter(map(str, spark.read.parquet(f"{written}/{name}.parquet").collect())) == before
    assert erasure.erase_accounts(spark, written, accounts).isEmpty()
