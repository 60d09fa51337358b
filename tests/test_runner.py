"""Session settings a stateful stream starts with."""

from wordflow.streaming.runner import ROCKSDB_STATE, STATE_STORE_PROVIDER, state_partitions

HDFS_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def test_rocksdb_is_used_when_the_session_names_no_state_store(spark):
    spark.conf.unset(STATE_STORE_PROVIDER)
    with state_partitions(spark, 3):
        assert spark.conf.get(STATE_STORE_PROVIDER) == ROCKSDB_STATE[STATE_STORE_PROVIDER]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get(STATE_STORE_PROVIDER, None) is None


def test_state_has_no_more_partitions_than_cores(spark):
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        with state_partitions(spark, None):
            assert spark.conf.get("spark.sql.shuffle.partitions") == str(spark.sparkContext.defaultParallelism)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)


def test_a_state_store_named_by_the_session_is_kept(spark):
    spark.conf.set(STATE_STORE_PROVIDER, HDFS_STATE)
    try:
        with state_partitions(spark, None):
            assert spark.conf.get(STATE_STORE_PROVIDER) == HDFS_STATE
        assert spark.conf.get(STATE_STORE_PROVIDER) == HDFS_STATE
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER)
