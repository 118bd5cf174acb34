import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from sparehouse.llm.jobs import TOKENIZER_FILE

# Disable Hypothesis timing checks, since load from Spark makes example run times unreliable.
settings.register_profile(
    "untimed",
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
    database=None,
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
