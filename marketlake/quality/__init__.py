"""Data quality checks for feeds, landed files and tables, in place of database constraints."""
