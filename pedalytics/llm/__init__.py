"""Operators that prepare text corpora for language-model training.

Every module holds one operator with a general DataFrame interface and, at
its end, one job function ``(spark, root) -> DataFrame`` that applies it to a
whole table below ``root`` with production parameters. Nothing else in the
library imports this package.
"""
