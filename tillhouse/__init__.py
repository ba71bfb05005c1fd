"""ETL jobs, warehouse loads and retail reports on PySpark.

``functions``  column expressions
``operators``  table-agnostic DataFrame transformations
``sources``    readers and writers for files, catalog tables, databases and web services
``plans``      batch jobs and reports built from the three packages above
``streaming``  jobs that incrementally update tables from incoming files
"""

__version__ = "0.1.0"
