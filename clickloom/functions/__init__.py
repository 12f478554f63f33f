"""Column-level functions: parsing raw text, money, time, tokens and string hashes.

Everything here returns a ``Column`` built from Spark's native expressions, so
it stays inside whole-stage code generation and runs on the executors.
"""
