"""The keyed, year-partitioned document store: change detection and incremental publishing."""
