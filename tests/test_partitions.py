"""Shuffles of a ledger have partitions in proportion to its size."""

from duesbook import session as S
from duesbook.sources import tables

from conftest import data_dir


def test_partitions_follow_the_size_of_a_ledger(spark, monkeypatch):
    keys = (S._PARTITIONS, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes")
    for key in keys:
        spark.conf.unset(key)
    try:
        tables.read_dues_rows(spark, data_dir("sf0.001"))
        assert spark.conf.get(S._PARTITIONS, None) is None
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "4m"
        monkeypatch.setattr(S, "LEDGER_BYTES", 100)
        tables.read_dues_rows(spark, data_dir("sf0.001"))
        few = int(spark.conf.get(S._PARTITIONS))
        tables.read_dues_rows(spark, data_dir("sf0.01"))
        assert int(spark.conf.get(S._PARTITIONS)) > 2 * few > 16
    finally:
        for key in keys:
            spark.conf.unset(key)
