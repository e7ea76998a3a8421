"""Helpers for temporarily overriding Spark session configuration in tests."""

from contextlib import contextmanager

from txscore.runtime import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF, RANGE_ROWS_CONF

# Low thresholds force small inputs to use the plans for hot keys and for tables too large to broadcast.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_CONF: 40,
    BROADCAST_ROWS_CONF: 3,
    RANGE_ROWS_CONF: 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def changed_settings(spark, settings: dict):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
