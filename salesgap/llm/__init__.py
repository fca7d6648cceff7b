"""Operators that prepare a text corpus for language-model training. Nothing else in the library depends on them.

Each operator requires the columns listed in its docstring and ignores any others. The ``queries``
module applies the operators to the tables in an input directory.
"""
