"""basketry: retail invoice analytics and customer segmentation on Spark.

Invoice lines are cleaned, returns are matched to purchases, sales are
summarised, customers get recency/frequency/monetary features and are
clustered, scored and profiled.  Every operator is a function from
DataFrames to a DataFrame, so the whole flow stays one lazy Spark plan
until a result is written.
"""

__all__ = ["session", "schemas"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value inside Python UDFs, so that
    executors run them without having the package installed."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError, AttributeError):
        pass


_ship_by_value()
