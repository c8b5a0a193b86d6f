"""taxolink: link analysis of taxonomy wiki dumps and sparse matrix products on Spark.

Subpackages
-----------
functions  column expressions: patterns, title/section/link extraction, number parsing
sources    readers and writers: dump records, rank-state text, matrix entry lines
operators  table jobs: record filters, link graph, score iteration, ranking, matrix product, sketches
plans      end-to-end jobs over a folder of tables, one function per job
streaming  incremental versions of the graph, count and product jobs
"""
