"""What old snapshots take up, against the files that each snapshot reads."""

import os

from pyspark.sql import functions as F

from subledger.plans.snapshots import storage_report
from subledger.session import snapshot_root
from subledger.sources.snapshots import Snapshot, publish, rewrite_touched


def test_only_files_that_no_kept_snapshot_uses_are_removable(spark, root):
    stored = Snapshot.open(spark, root)
    first = publish(spark, {"movies": stored.table("movies").repartition(3, "id"), "services": stored.table("services")}, base=stored)
    # The second snapshot shares all but one file of the movies with the first, and has new services.
    dearer = rewrite_touched(first, "movies", lambda m: m.where("id = 1"), lambda m: m.withColumn("price", F.lit(1).cast("decimal(10,2)")))
    second = publish(spark, {"services": stored.table("services")}, base=first, rewritten={"movies": dearer})
    third = publish(spark, {}, base=second, appended={"movies": stored.table("movies").where("id = 2").withColumn("id", F.lit(9))})
    snapshots = [first, second, third]

    for keep in (1, 2, 3):
        got = {(r["snapshot"], r["table_name"]): r for r in storage_report(spark, keep=keep).collect()}
        used = {(n, name): {f.removeprefix("file:") for f in snap.files(name)} for n, snap in enumerate(snapshots, 1) for name in snap.paths}
        assert set(got) == set(used)
        for (n, name), files in used.items():
            row = got[n, name]
            later = set().union(*(used[m, name] for m in range(n + 1, 4)))
            gone = {f for f in files - later if n <= 3 - keep and f.startswith(snapshot_root(spark))}
            assert row["kept"] == (n > 3 - keep)
            assert (row["files"], row["bytes"]) == (len(files), sum(map(os.path.getsize, files)))
            assert (row["removable_files"], row["removable_bytes"]) == (len(gone), sum(map(os.path.getsize, gone)))
        assert (got[1, "services"]["removable_files"] > 0) == (keep < 3)
        assert got[1, "payments"]["removable_files"] == 0


def test_no_snapshots(spark, root, tmp_path):
    assert storage_report(spark, f"{tmp_path}/none").count() == 0
