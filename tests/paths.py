"""Where the test tables live: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(DATA_ROOT, name)
