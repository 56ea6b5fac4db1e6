"""Catalog and competitor-price analytics as Spark DataFrame jobs.

The package turns stored supplier mail, captured shop pages and catalog
tables into reconciled product rows, supplier costs and competitor margins.

Layout:

* ``vitrine.functions`` - column expressions (text keys, price parsers, margins).
* ``vitrine.operators`` - DataFrame -> DataFrame jobs (extraction, joins, ids).
* ``vitrine.sources`` - table scans, versioned writes, mail and workbook ingestion.
* ``vitrine.plans`` - whole jobs and ``(spark, root)`` entry points per report.
* ``vitrine.streaming`` - incremental versions of the page and mail jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
