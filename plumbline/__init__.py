"""plumbline: data-quality audits as Spark DataFrame operators.

Operators take and return lazy DataFrames and use only Spark's built-in
expressions, so every check runs distributed at any data size. The
``plans`` package binds them to the order platform's tables; ``streaming``
keeps audits current as rows land; ``sources`` reads and parses the raw
tables.
"""

__version__ = "0.1.0"
