"""Spark SQL expression builders.

Each takes and returns SQL strings for ``selectExpr``, ``where`` or ``expr``. A string needs a single
Py4J call, whereas a ``Column`` needs several per operator, which adds up in wide plans.
"""
