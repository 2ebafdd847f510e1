"""tidemark: a Spark-native market-data warehouse.

Landed vendor price bars, ticker profiles, news payloads and text-scorer
replies are cleaned into a star schema, turned into technical and
price-dynamics features and a daily news sentiment, used to train and
evaluate boosted-tree forecasters, and queried for any number of symbols
at once.  Every job is a DataFrame plan; Catalyst and AQE choose the
physical strategy.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's functions to Python workers by value, so grouped
    # pandas functions run even where the package is not installed on the
    # executors (a repository checkout submitted from the driver).
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
