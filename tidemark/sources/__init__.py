"""Readers: named Parquet tables, text files, click CSV lines and topics."""
