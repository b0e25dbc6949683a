"""Test that session defaults are applied only on request and never override user settings."""

from tillstar.operators.joins import estimate_partition_count
from tillstar.queries import layers
from tillstar.session import RUNTIME_DEFAULTS, configured, apply_runtime_defaults

SKEW_FACTOR_CONF = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"


def create_default_session(spark):
    session = spark.newSession()
    for key in RUNTIME_DEFAULTS:
        session.conf.unset(key)
    return session


def test_runtime_defaults_preserve_user_settings(spark):
    session = create_default_session(spark)
    session.conf.set(SKEW_FACTOR_CONF, "9")
    apply_runtime_defaults(session)
    assert {
        key: session.conf.get(key) for key in RUNTIME_DEFAULTS
    } == RUNTIME_DEFAULTS | {SKEW_FACTOR_CONF: "9"}


def test_reads_and_writes_leave_session_config_unchanged(spark, awkward_dir):
    session = create_default_session(spark)
    original_conf = session.conf.getAll
    with configured(
        session, {SKEW_FACTOR_CONF: "9", "spark.sql.shuffle.partitions": "2"}
    ):
        assert layers.silver_stores(session, awkward_dir).count()
    assert session.conf.getAll == original_conf


def test_partition_count_scales_with_input_size_up_to_configured_limit(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "200000"
    )
    assert (
        estimate_partition_count(session.range(4_000))
        == spark.sparkContext.defaultParallelism
    )
    assert estimate_partition_count(session.range(10**12)) == 200_000
