"""cardwise: card transaction profiling, business-card classification and
explanation as Spark jobs.

Subpackages: ``sources`` (transaction files, stored stages, saved models),
``functions`` (column expressions), ``operators`` (DataFrame operators),
``plans`` (runnable jobs of (spark, data_dir)) and ``streaming`` (the same
tables kept current from streams).
"""
