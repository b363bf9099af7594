"""Audits, repairs, deduplication and analytical tables over shop DataFrames."""
