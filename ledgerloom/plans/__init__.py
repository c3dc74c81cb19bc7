"""The warehouse jobs: loads, dimensions, fraud rules, marts and order ETL."""
