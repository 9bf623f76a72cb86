from tests.conftest import data_root, spark

__all__ = ["data_root", "spark"]
