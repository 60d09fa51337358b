from tests.conftest import scratch, small_tables, spark

__all__ = ["scratch", "small_tables", "spark"]
