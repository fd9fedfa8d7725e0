"""Keyed event-stream and table analytics on Spark.

Every operator is a DataFrame-to-DataFrame function, so jobs compose with
``df.transform``.  Batch and Structured Streaming share the same column
expressions; the batch form defines the semantics.
"""

__all__ = ["session", "sources", "operators", "functions", "plans", "streaming"]


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value, so executors
    need no installed copy of it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
