"""textsignal: predict a market's daily direction from large text collections with Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), whole jobs bound to
the input tables of a folder (``plans``) and restartable stream jobs (``streaming``).
Everything runs as Spark DataFrame or MLlib work; nothing collects data rows to the
driver.
"""

__version__ = "0.1.0"
