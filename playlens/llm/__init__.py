"""Operators for preparing language-model training text with Spark.

Each module holds one operator with its own general interface; ``queries``
applies them with production parameters to a folder of tables.  Nothing else in
the library imports this subpackage.

Words are runs of bytes other than space and U+0009 to U+000D, with A-Z
lower-cased, unless a module says otherwise.
"""
