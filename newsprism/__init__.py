"""newsprism: build article corpora from captured web pages and train text classifiers, on Spark.

The package is a set of plain functions over Spark DataFrames:

* ``sources``   – read the crawl tables, text corpora and URL list files.
* ``functions`` – column expressions (URL parsing, HTML scanning, line splitting).
* ``operators`` – the building blocks: link extraction, crawl, robots rules,
  boilerplate removal, corpus preparation, features, the classifier.
* ``plans``     – end-to-end jobs that take a folder of tables and return a DataFrame.
* ``streaming`` – Structured Streaming versions of the fetch-log jobs.
"""

__version__ = "0.1.0"
