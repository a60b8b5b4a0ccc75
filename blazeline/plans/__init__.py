"""Pipelines over DataFrames: one module per report layout, plus the historical and
current tables, full-series analyses, quality statistics, archive profiles, export
conversion, and DuckDB reference SQL stating what the exact queries return."""
