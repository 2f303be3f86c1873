"""Batch jobs, each a function of a session and the folder that holds the input tables.

Jobs that store tables also take an output folder and use scratch space without one. The ``*_sql`` modules
state the same results in DuckDB SQL, written independently so that the tests can compare the two.
"""
