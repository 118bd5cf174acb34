"""Native column expressions (no Python UDFs) for exact money arithmetic, calendar periods and CSV parsing."""
