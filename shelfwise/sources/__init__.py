"""Reading and writing the raw tables, the warehouse and CSV extracts."""
