"""Structured Streaming variants of the incremental jobs.

Each job reads a crawl table as a file stream, keeps its state in the
checkpoint folder (so a stopped query resumes where it left off without
counting anything twice), and writes to a Parquet table.
"""
