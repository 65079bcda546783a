"""Jobs: bronze, silver, gold, full refresh, incremental loads and reports."""
