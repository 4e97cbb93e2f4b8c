"""taxaflow: biodiversity genomics metadata processing on Apache Spark.

The package turns a sample registry, archive reports (runs, assemblies,
analyses), taxonomy documents and curated portal documents into species
records, quarantine tables, warehouse tables and publishing files.  Every
job is a chain of DataFrame transformations; nothing is looked up per
record over the network and nothing passes through the Spark driver.

Layout:

* ``sources``   - readers for input tables and writers for output tables.
* ``functions`` - Column expressions (attribute folding, annotation
                  parsing, XML and JSON document extraction).
* ``operators`` - DataFrame -> DataFrame building blocks (current sample
                  versions, classification, host resolution, taxonomy,
                  archive record aggregation, ...).
* ``plans``     - the named jobs, each ``fn(spark, root) -> DataFrame``.
* ``streaming`` - incremental and Structured Streaming jobs.
"""

__version__ = "0.1.0"
