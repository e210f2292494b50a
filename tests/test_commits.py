"""Write-then-commit tables: uncommitted attempts are invisible, one attempt per key is read."""

import os

from zipcontours.sources.commits import committed, read_all_committed, read_committed, write_committed


def test_only_committed_attempts_are_read(spark, scratch):
    folder = os.path.join(scratch, "t")
    assert read_committed(spark, folder) is None
    df = spark.createDataFrame([(1,), (2,)], "v int")
    write_committed(df, folder)
    os.makedirs(os.path.join(folder, "attempt-table-zzzz"))
    assert sorted(r.v for r in read_committed(spark, folder).collect()) == [1, 2]


def test_replayed_key_is_read_once(spark, scratch):
    folder = os.path.join(scratch, "b")
    for key in ("b1", "b2", "b2"):
        write_committed(spark.createDataFrame([(key,)], "k string"), folder, key)
    assert len(committed(spark, folder)) == 2
    assert sorted(r.k for r in read_all_committed(spark, folder).collect()) == ["b1", "b2"]
