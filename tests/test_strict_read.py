"""The strict read refuses files that don't hold what a table declares."""

import pytest
from pyspark.sql import functions as F

from subledger.schema import SPECS
from subledger.sources.tables import scan_table


def test_absent_columns_are_null_only_where_they_may_be(spark, tmp_path):
    spec = SPECS["subscribers"]
    empty = spark.createDataFrame([], spec.struct())
    empty.drop("last_payment_date").write.parquet(str(tmp_path / "older"))
    assert scan_table(spark, str(tmp_path / "older"), spec).columns == spec.column_names
    empty.drop("phone").write.parquet(str(tmp_path / "broken"))
    with pytest.raises(TypeError, match="phone"):
        scan_table(spark, str(tmp_path / "broken"), spec)


def test_every_file_is_judged_by_itself(spark, tmp_path):
    spec = SPECS["subscribers"]
    empty = spark.createDataFrame([], spec.struct())
    for name, odd in (("narrow", empty.withColumn("balance", F.col("balance").cast("decimal(8,2)"))), ("phoneless", empty.drop("phone"))):
        for rows in (empty, odd):
            rows.write.mode("append").parquet(str(tmp_path / name))
        with pytest.raises(TypeError, match="balance" if name == "narrow" else "phone"):
            scan_table(spark, str(tmp_path / name), spec)
