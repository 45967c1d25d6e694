"""Sales-operations analytics on Spark: from raw CRM exports to call sheets, pay and reports."""

__version__ = "0.1.0"
