"""The statistics tables, one module per subject; each table is a function of (spark, root)."""
