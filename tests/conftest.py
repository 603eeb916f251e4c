from tests.support.fixtures import data_dirs, lake, spark, spark_settings

__all__ = ["data_dirs", "lake", "spark", "spark_settings"]
