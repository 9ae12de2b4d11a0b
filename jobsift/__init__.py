"""jobsift: job-board harvest, ranking and market analytics on Apache Spark.

The package turns sitemap files, a URL queue, fetched pages, stored offers,
harvest logs and model replies into DataFrames and composes them with the
DataFrame API:

* ``sources``    readers for the tables and the sitemap XML column
* ``functions``  Column expressions (text normalisation, salary, dates, labels)
* ``operators``  DataFrame -> DataFrame steps (rules, reports, queue updates,
                 page extraction, ranking, scoring)
* ``sinks``      CSV / Markdown / report writers and table snapshots
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``plans``      named jobs that read a table folder and run one workflow
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers that run
    its pandas UDFs do not need the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
