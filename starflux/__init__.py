"""starflux: bulk light-curve transit analytics on Spark.

Every operator is a plain DataFrame-to-DataFrame function keyed by the curve
version (``upload_id``), the star (``curve_id`` / ``kepid``) or the pixel
product (``product_id``), so one call analyses a whole table of curves.

Sub-packages:

- ``sources``: reading the stored tables, raw uploaded files and the catalog;
  writing curve, summary, detector and JSON stores.
- ``functions``: column-level helpers (NaN scrubbing, id parsing, rounding,
  display formatting).
- ``operators``: the curve, transit, detector, catalog, photometry, summary
  and report operators.
- ``plans``: ready-made jobs ``(spark, root) -> DataFrame`` that read the
  stored tables under ``root`` and compose the operators.
- ``streaming``: Structured Streaming versions of ingestion and summaries.
"""

__version__ = "0.1.0"
