"""Exact de-duplication by progressive refinement, in DataFrame operations only.

Texts are first told apart by their length, then by a hash of their first
characters; only texts that still have a possible partner are hashed whole.
Every grouping is an aggregate with map-side combining, so a text that makes up
a third of the table costs one row per task.

Defined results: a null text equals an empty one. Of equal texts the row with
the largest id is kept; null ids sort below all others. Rows repeated with the
same id and text are one document: `exact_duplicates` marks them all alike and
`drop_exact_duplicates` leaves one. Columns of the input that carry the name of
a result column are replaced by it. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.staging import read_table, staged

PREFIX_CHARS = 64


def _text(column: str) -> F.Column:
    return F.coalesce(F.col(column), F.lit(""))


def duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per text that occurs more than once: text_sha256, keep_id, keep_rows, group_size.

    keep_rows counts the rows that carry keep_id with this text.
    """
    rows = docs.select(F.col(id_col).alias("id"), _text(text_col).alias("body"))
    lengths = rows.select(F.octet_length("body").alias("n_bytes"), F.xxhash64(F.substring("body", 1, prefix_chars)).alias("prefix"))
    counted = staged(spark, lengths.groupBy("n_bytes", "prefix").agg(F.count("*").alias("n")), "length-prefix")
    same_length = counted.groupBy("n_bytes").agg(F.sum("n").alias("rows")).where("rows > 1").select("n_bytes")
    suspects = counted.where("n > 1").join(same_length, "n_bytes", "left_semi").select("n_bytes", "prefix")
    survivors = (rows.withColumn("n_bytes", F.octet_length("body"))
                 .withColumn("prefix", F.xxhash64(F.substring("body", 1, prefix_chars)))
                 .join(suspects, ["n_bytes", "prefix"], "left_semi"))
    return (survivors.select("id", F.sha2("body", 256).alias("text_sha256"))
            .groupBy("text_sha256", "id").agg(F.count("*").alias("n"))
            .groupBy("text_sha256")
            .agg(F.max(F.struct("id", "n")).alias("kept"), F.sum("n").alias("group_size"))
            .where("group_size > 1")
            .select("text_sha256", F.col("kept.id").alias("keep_id"), F.col("kept.n").alias("keep_rows"), "group_size"))


def _marked(docs: DataFrame, groups: DataFrame, id_col: str, text_col: str) -> DataFrame:
    added = ["text_sha256", "keep_id", "keep_rows", "group_size", "kept"]
    own = docs.drop(*[c for c in added if c not in (id_col, text_col)])
    found = F.col("group_size").isNotNull()
    return (own.withColumn("text_sha256", F.sha2(_text(text_col), 256))
            .join(groups, "text_sha256", "left")
            .withColumn("keep_id", F.when(found, F.col("keep_id")).otherwise(F.col(id_col)))
            .withColumn("keep_rows", F.coalesce("keep_rows", F.lit(1)))
            .withColumn("group_size", F.coalesce("group_size", F.lit(1)).cast("long"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))))


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs with text_sha256, keep_id, group_size and kept."""
    groups = duplicate_groups(spark, docs, id_col, text_col)
    return _marked(docs, groups, id_col, text_col).drop("keep_rows")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs that stay, one for each different text, with the columns of docs."""
    groups = staged(spark, duplicate_groups(spark, docs, id_col, text_col), "exact-groups")
    kept = _marked(docs.select("*"), groups, id_col, text_col).where("kept")
    columns = [c for c in docs.columns]
    if groups.where("keep_rows > 1").isEmpty():
        return kept.select(*columns)
    once = kept.where("keep_rows = 1").select(*columns)
    repeated = kept.where("keep_rows > 1").dropDuplicates(["text_sha256"]).select(*columns)
    return once.unionByName(repeated)


def document_copies(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every document with the id that stands for its text, the group's size and whether it stays."""
    marked = exact_duplicates(spark, read_table(spark, inputs_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
