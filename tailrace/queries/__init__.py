"""The jobs and reports of a lender's change-data platform, built from the rest of the library.

Each is a function of a session and a data folder that returns a DataFrame. Those that write do so
under a new path in the shared folder and return what they wrote, read back. Beside each module
lies one ending in ``_sql``, which states the same results independently, in DuckDB's SQL.
"""
