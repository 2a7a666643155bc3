"""Jobs bound to the tables of a folder: each query takes (spark, folder) and returns a DataFrame.

DuckDB SQL stating each result (over views named after the tables) sits beside the
queries it states, as ``*_SQL`` constants; the tests compare both.
"""
