"""vitalis: profiling and regression of delivered vital statistics on Spark.

Reads life expectancy and death rates per year, population group and sex as
delivered by reporting areas, cleans the text values, profiles them (summaries,
yearly trends, grouped statistics, sigma outliers, chart tables), fits an
elastic-net regression, and keeps cleaned and merged tables current in batch
or as streams. Every job is a Spark DataFrame plan.
"""

__version__ = "0.1.0"
