"""A text corpus made ready for training, in five stages over the ``documents`` table.

Every stage takes all documents that the one before it kept, as (spark, docs, tables_dir), and
returns a DataFrame that is written and read back for the next. The columns stay those of
``documents`` until the last stage adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import contamination, jobs, language_id, mixing, sharding, simhash
from flightlake.llm.store import numbered, written
from flightlake.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters and doubtful ones go."""
    model = language_id.train_language_model(docs, F.lit(True))
    return language_id.identify(docs, model).where(~F.col("rejected")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, one row: that with the smallest id, null ids last."""
    rows = numbered(docs, "__row")
    # Ids may repeat or be null, so the row number settles which row stays.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    groups = simhash.near_duplicates(rows.withColumn("__place", place), jobs.SHINGLE_WORDS,
                                     jobs.FINGERPRINT_BITS, key="__place")
    kept = (groups.where(F.col("__place.__row") == F.col("component_id.__row"))
            .select(F.col("__place.__row").alias("__row")))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which less than a twentieth of the words stand in benchmark passages."""
    found = contamination.find_items(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(~contamination.is_contaminated()).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources mixed by weight: each document as often as the mix takes it."""
    # Ids may repeat or be null, so each row finds its own copies by number.
    rows = numbered(docs, "__row")
    mixed = mixing.mix(rows, jobs.SOURCE_WEIGHTS, keep=("__row",))
    return mixing.repeated(rows, mixed, key="__row").select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The shard of each document, in a new column ``shard``."""
    return sharding.place(docs, sharding.shard_tree(jobs.SHARDS))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
