"""ecoweave: apparel-catalog analytics on Spark.

Turns stored retailer pages, feeds and raw product records into a clean catalog with a
product-part-material composition table, scores every product for material impact,
circularity and brand conduct, and recommends better-scoring alternatives.  Every job is a
DataFrame transformation over whole tables; rule tables and selectors are inputs.
"""

import sys

try:
    from pyspark import cloudpickle

    # The package's pandas UDFs run in executor Python workers.  Ship their code by value so
    # the workers need not have the package on their path (no --py-files needed).
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

__all__ = ["session"]
