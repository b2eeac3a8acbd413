"""Composed jobs. Each public function of ``(spark, tables_dir)`` runs one job over the lake
tables found in ``tables_dir`` and returns its result as a DataFrame; the ``run_*`` functions are
job entry points over explicit input and output paths."""
