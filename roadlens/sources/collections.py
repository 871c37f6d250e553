"""Tables as named collections in any storage that Spark has a format for.

The format's name and its options go to Spark unchanged, for writing and for
reading, so a document database, a lake table format or plain files work alike
once their format is installed:

    CollectionStore(spark, "mongodb", {"connection.uri": "...", "database": "roads"})
    CollectionStore(spark, "orc", {"compression": "zlib"}, name_option="path", prefix="/data/published/")
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CollectionStore:
    """Writes and reads collections through one storage format.

    `name_option` is the option that tells the format which collection is meant;
    its value is `prefix` followed by the collection's name. Formats that bring
    their own types and refuse declared ones need `declare_types=False`.
    """

    def __init__(self, spark: SparkSession, storage_format: str, options: dict[str, str] | None = None, *,
                 name_option: str = "collection", prefix: str = "", declare_types: bool = True):
        self.spark = spark
        self.storage_format = storage_format
        self.options = dict(options or {})
        self.name_option = name_option
        self.prefix = prefix
        self.declare_types = declare_types

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> None:
        """Write `df` as collection `name`. Overwriting twice leaves the same documents as once; appending adds all rows."""
        (df.write.format(self.storage_format).options(**self.options).option(self.name_option, self.prefix + name)
         .mode(mode).save())

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Collection `name` with the columns and types of `schema`.

        Formats that leave null fields out of their documents give them back as NULL.
        """
        reader = self.spark.read.format(self.storage_format).options(**self.options).option(self.name_option, self.prefix + name)
        df = (reader.schema(schema) if self.declare_types else reader).load()
        there = set(df.columns)
        return df.select(*[(F.col(f"`{f.name}`") if f.name in there else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def publish(store: CollectionStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Replace one collection for each table, read all of them back and return every document.

    `collection` names a document's collection; columns its table doesn't have are NULL.
    """
    for name, df in tables.items():
        store.write(name, df)
    found = [store.read(name, df.schema).select(F.lit(name).alias("collection"), "*") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
