"""Helpers for working with input files and splits."""

from pyspark.sql import DataFrame


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the URI of every input file of ``scan``, including empty files that produce no rows."""
    spark = scan.sparkSession
    file_uris = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(scan._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(file_uris, string_encoder).toDF(), spark
    )


def with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Plan a file scan once so that every job uses the same input splits and tasks. No data is copied.

    Spark derives the split size from the number of cores, which changes as executors are added or removed.
    """
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.javaRDD(), scan._jdf.schema()),
        spark,
    )


def take_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Eagerly fetch up to ``num_rows`` arbitrary rows, scanning as few splits as possible.

    By contrast, a ``limit`` that is not the last step of a query launches a task for every split.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            df._jdf.takeAsList(num_rows), df._jdf.schema()
        ),
        spark,
    )
