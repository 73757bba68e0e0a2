"""From raw documents to training shards, in five stages.

1. quality rules: anomalous documents go;
2. near-duplicates: one document of each group stays;
3. benchmark text: documents that hold benchmark questions or answers go;
4. mixing: documents are drawn so that sources, languages and topics get their share;
5. sharding: what is left is dealt to shards that stay put when shards are added.

Each stage takes `(spark, docs, source_dir)` and returns a DataFrame with the columns of the
documents; the last one adds the shard. `run` writes each stage's result to the shared folder and reads
it again for the next.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from velostar.llm.common import table
from velostar.llm.decontamination import drop_contaminated
from velostar.llm.mixing import EXPONENTS, KEEP, mix_documents
from velostar.llm.near_duplicates import drop_near_duplicates
from velostar.llm.quality import keep_good_documents
from velostar.llm.sharding import assign_shards
from velostar.operators import shared_dir

SHARDS = 8


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return keep_good_documents(docs, table(spark, source_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, from_files=True)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, source_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return mix_documents(docs, EXPONENTS, keep=KEEP).filter("sampled").select(*[f"`{c}`" for c in docs.columns])


def sharding(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return assign_shards(docs, SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in `source_dir`."""
    docs, folder = table(spark, source_dir, "documents"), f"{shared_dir(spark)}/velostar-corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
