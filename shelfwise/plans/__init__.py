"""Whole jobs composed from the operators: ETL, exports, reports."""
