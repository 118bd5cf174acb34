"""Predefined jobs. Each takes a SparkSession and a directory of tables and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Date-dependent jobs take ``as_of``.
"""

from importlib.resources import files


def load_sql_definitions() -> dict[str, str]:
    """Load the independent DuckDB reference queries, keyed by job name. Tests compare job results against them."""
    scripts = (
        script
        for script in files(__name__).joinpath("sql").iterdir()
        if script.name.endswith(".sql")
    )
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }
