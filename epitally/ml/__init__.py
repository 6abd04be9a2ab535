"""Ten binary classifiers that train and score on Spark, plus utilities for comparing them.

Each is a ``pyspark.ml`` estimator over rows with a unique ``id``, an array of finite ``features``
and a 0/1 ``label``. Training data stays on the executors; only model-sized aggregates and
fixed-size samples are collected. Fitted models are independent of row order and partitioning.
"""
