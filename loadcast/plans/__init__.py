"""End-to-end jobs over a folder of tables (``NAME.parquet`` per table).

Each public function takes ``(spark, data_dir, ...)``, reads the tables it
needs with declared schemas and returns a DataFrame; jobs that write also
take an output path (a fresh folder under the session's checkpoint folder by
default) and return what they wrote, read back.
"""
