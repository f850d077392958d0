"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns what it keeps.  All but the last
return the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.common import read_table, stored
from orderlake.llm.decontamination import keep_uncontaminated
from orderlake.llm.language import keep_identified
from orderlake.llm.near_duplicates import keep_one_per_class
from orderlake.llm.packing import pack_stage
from orderlake.llm.secrets import mask_secrets

STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_per_class),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret masking", mask_secrets),
    ("packing", pack_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, storing what each one keeps."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "pipeline")
    return docs
