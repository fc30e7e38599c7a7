"""jobforge: job-postings curation on Spark.

Captured search responses, result pages and detail pages go in; a curated
``jobs`` table comes out.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
