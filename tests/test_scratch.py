"""A ScratchScope deletes only the temporary tables it created."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark import cloudpickle

from prepwright.session import setting
from prepwright.sources.scratch import SHUFFLE_CLEANUP, ScratchScope


def folder_of(table):
    return Path(urlparse(table.inputFiles()[0]).path).parent


def test_scratch_tables_are_deleted_on_release_or_scope_exit(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    with ScratchScope(spark) as scratch:
        first_df = scratch.table(source_df)
        second_df = scratch.table(first_df.filter("id < 5"))
        folders = list(map(folder_of, (source_df, first_df, second_df)))
        scratch.release(source_df)
        scratch.release(first_df)
        assert [folder.exists() for folder in folders] == [True, False, True]
        assert second_df.count() == 5
    assert [folder.exists() for folder in folders] == [True, False, False]


def test_overlapping_scopes_can_close_out_of_order(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP)
    with ScratchScope(spark) as outer_scope, ScratchScope(spark):
        outer_scope.close()
        assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_value


def test_scope_class_is_picklable_while_a_scope_is_open(spark):
    with ScratchScope(spark):
        assert cloudpickle.dumps(ScratchScope)


def test_nested_config_overrides_are_restored_in_reverse_order(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    with setting(session, conf_key, "3"), setting(session, conf_key, "5"):
        with setting(session, conf_key, "3"):
            assert [s.conf.get(conf_key) for s in (session, spark)] == ["3", "8"]
        assert session.conf.get(conf_key) == "5"
    assert session.conf.get(conf_key) == "8"
