"""Readers for all job inputs: Parquet directories, text files and the live database."""
