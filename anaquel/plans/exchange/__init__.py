"""Import and export of source tables between Parquet, CSV and a relational database."""
