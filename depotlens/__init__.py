"""Supply-chain and ERP analytics on Spark DataFrames.

Reports are pure functions from DataFrames (and a few run parameters) to a
DataFrame.  ``depotlens.sources`` reads the ERP extracts with declared
schemas and writes report partitions, ``depotlens.functions`` holds column
expressions, ``depotlens.operators`` the reusable relational building blocks
(as-of and band joins, top-1 per key, hierarchy walks, time grains),
``depotlens.plans`` the reports themselves and ``depotlens.streaming`` the
continuously updated variants.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
