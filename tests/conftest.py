from tests.support.fixtures import (
    awkward_folder,
    lake,
    pytest_addoption,
    pytest_generate_tests,
    spark,
    table_set,
    tables,
)

__all__ = [
    "awkward_folder",
    "lake",
    "pytest_addoption",
    "pytest_generate_tests",
    "spark",
    "table_set",
    "tables",
]
