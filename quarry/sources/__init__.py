"""Readers for raw text formats, parsers for lines already in a table, and stored-table sinks."""
