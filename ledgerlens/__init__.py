"""Project-accounting analytics on Spark.

From ERP extracts (project master, ledger postings, timesheets, commitments,
invoices, receipts) the library computes per project and phase the approved
budget, materials and total cost, commitments, recognized revenue, billing and
receipts; lists recent labor; reconciles those figures against exported CSV
reports; and builds a table inventory and a column-level data dictionary from
stored HTML pages.  Every job is a declarative DataFrame plan, so Catalyst
prunes columns, pushes filters into the Parquet scan and plans partial
aggregation before each shuffle.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
