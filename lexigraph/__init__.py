"""lexigraph: text, index, graph and timeline analytics as Spark DataFrame jobs.

The package is organised by role:

* ``functions``  column expressions shared by the operators (tokens, ids, tweet times)
* ``sources``    readers and writers: project tables, text part files, offsets,
                 the sorted index store, the bucketed term table, rank snapshots
* ``operators``  DataFrame -> DataFrame operators (counting, association, index,
                 search, graph, pagerank, timeline)
* ``plans``      end-to-end jobs that read a data folder, run operators, save the
                 outputs the jobs are meant to leave behind and return a DataFrame
* ``streaming``  Structured Streaming forms of the hourly tweet counts

Every operator is written with built-in Spark SQL functions so that Catalyst plans
and whole-stage code generation run the work; nothing is collected to the driver.
"""

__version__ = "0.1.0"
