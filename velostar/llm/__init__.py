"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its general interface and one query function taking
`(spark, source_dir)` that runs it over a whole table. Nothing else in the library imports this
package.
"""
