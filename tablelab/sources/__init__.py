"""Readers and writers: the Parquet tables, delimited rating and catalogue files, exports."""
