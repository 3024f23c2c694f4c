"""pitwatch: daily mine-operations metrics on Apache Spark.

Production shift logs arrive as SQL export statements, equipment sensor
readings as landed CSV rows and weather as stored responses of a daily
weather service.  The package turns them into typed tables, cleans them, and
computes mine-day metrics (production, quality grade, equipment utilization,
fuel efficiency, rainfall and the impact of rain on output), plus the
reports, audits, sinks and streaming jobs built around that job.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions; jobs in :mod:`pitwatch.plans` wire them to table folders.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
