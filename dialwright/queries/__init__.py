"""Entry points that run each job and plan on a folder of Parquet exports.

Each function takes ``(spark, data_dir)``, uses the dates in ``parameters``, and returns a
DataFrame. Jobs write their outputs to a new folder under ``spark.checkpoint.dir``; call
``dialwright.jobs`` or ``dialwright.streaming`` directly to choose dates and output paths.

Each module has a ``NAME_sql`` counterpart with equivalent DuckDB SQL that tests compare against.
"""
