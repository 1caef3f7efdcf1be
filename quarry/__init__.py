"""quarry: batch and streaming analytics over ratings, catalogs, people, weather,
purchases, text and co-appearance graphs, written as Spark DataFrame jobs.

Layout:
    functions/  column expressions (tokenising, unit conversion, money, arrays, recoding)
    sources/    readers for delimited text, raw lines, adjacency lists and name files; sinks
    operators/  DataFrame -> DataFrame building blocks (counting, summaries, similarity,
                graph search, sketches, models)
    streaming/  incremental jobs with restartable, idempotent stored results
    plans/      the end-to-end jobs, one function per job, taking (spark, data_dir)
"""

__version__ = "0.2.0"
