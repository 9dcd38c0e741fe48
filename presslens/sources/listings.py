"""Reader for saved shard listing responses from the file host."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslens.sources import schemas


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read listing responses as ``listing_id, corpus, listed_year, body``.

    ``path`` is a Parquet table with those columns, or a file or glob ending in ``.json``. A raw
    response named like ``2016.json`` lists that year's sample; any other lists the full corpus.
    Raw responses are assigned a ``listing_id`` in path order within each corpus.
    """
    if not path.endswith(".json"):
        return spark.read.schema(schemas.SHARD_LISTINGS).parquet(path)
    year = F.regexp_extract("_metadata.file_name", r"\A(\d{4})\.json\z", 1).try_cast(
        "int"
    )
    responses = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.when(year.isNull(), "full").otherwise("sample").alias("corpus"),
        year.alias("listed_year"),
        F.col("value").alias("body"),
    )
    listing_id = F.row_number().over(Window.partitionBy("corpus").orderBy("file"))
    return responses.select(
        listing_id.cast("long").alias("listing_id"), "corpus", "listed_year", "body"
    )
