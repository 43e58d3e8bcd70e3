"""The views and reports: one function per query, taking ``(spark, tables_folder)``,
plus a ``*_view`` function taking a :class:`~lastleg.sources.tables.Tables` and rules."""
