"""Operators that prepare text for training language models.

Each module holds one operator: a function from a DataFrame of documents (or
pages) to a DataFrame, or a column function to use inside one. `jobs` applies
them to the tables stored under a root folder. The executors import this
package, so install it there or ship it with ``--py-files``.
"""
