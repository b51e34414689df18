"""Warehouse load auditing on Spark.

Turns batch logging calls into run summaries and step detail (in batch or as a
stream), renders metadata-check reports, profiles tables after a load, rolls up
installment billing status, measures and slices text by legacy byte widths,
derives batch calendars and reshapes scheduler exports.  Every job is a
DataFrame transformation built from Spark's own expressions.
"""

__version__ = "0.1.0"
