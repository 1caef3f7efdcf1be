"""DataFrame -> DataFrame building blocks. Operators take column names, never create a
session, read a path or print."""
