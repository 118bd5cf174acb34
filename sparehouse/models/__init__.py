"""Statistical models fitted on warehouse data and scored as Spark expressions."""
