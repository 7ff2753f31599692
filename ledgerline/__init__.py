"""ledgerline: turn normalised card-issuing tables into flat, validated datasets on Spark.

The library reads the four source tables (members, accounts, cards, card
transactions), audits their declared constraints, flattens them into one text
row per transaction, exports the result as CSV or Parquet, checks exported files
for quality, and keeps the transaction table current from a change feed, in
batch or as a stream. Every step is a DataFrame transformation, so Spark plans,
partitions and shuffles the work.
"""

__version__ = "0.1.0"
