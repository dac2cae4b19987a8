"""End-to-end jobs: queries over the tables, loads into the warehouse, and the report run."""
