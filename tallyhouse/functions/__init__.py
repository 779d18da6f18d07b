"""Helpers that build scalar Spark SQL expressions.

Each function takes and returns SQL expression strings for use in ``selectExpr``, ``where`` or
``F.expr``. Operators apply them to every column of wide tables, where one parsed expression is
far cheaper to plan than hundreds of ``Column`` calls.
"""
