"""Operators for preparing language-model training data: de-duplication, quality, archives,
mixing and tokenising. Every operator takes DataFrames and keeps intermediate tables in the
session's shared checkpoint folder."""
