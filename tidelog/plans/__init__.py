"""The jobs. Each public function takes ``(spark, root)``, where ``root`` is the
folder holding the tables as ``<name>.parquet``, and returns a DataFrame."""
