"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``queries`` applies
them to whole tables under ``<folder>/<table>.parquet``. Nothing else in the
library imports this package.
"""
