"""rxpulse: Spark jobs for public health and pharmacy channel posts.

The package turns collected channel messages and photos into a queryable
warehouse and reports:

* ``sources``    read and write the message lake, the image lake and tables.
* ``functions``  column expressions (text rules, dates, percentages, paths).
* ``operators``  DataFrame -> DataFrame building blocks: loading, keys,
                 enrichment, image scoring, dimensional models, reports,
                 search, data-quality checks and analyses.
* ``plans``      whole jobs composed from operators, plus one callable per
                 report that reads the named tables of a folder.
* ``streaming``  incremental lake loading with Structured Streaming.
"""

__version__ = "0.1.0"
