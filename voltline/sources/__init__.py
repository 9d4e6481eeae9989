"""Readers and writers: tables, landed wide CSVs, workbooks, sinks."""
