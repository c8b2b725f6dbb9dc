"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is written as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.jobs import BYTE_TOKENIZER, table, tokenizer
from vigil.llm.language import identify, train
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.packing import pack
from vigil.llm.repeats import remove_repeats
from vigil.session import checkpoint_dir


def _packed(docs: DataFrame) -> DataFrame:
    """``text`` and all other columns in one, so that no operator's own columns can clash with them."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_others"))


def _whole(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col("text") if c == "text" else F.col("_others")[c].alias(c) for c in columns])


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language is recognised, such as junk and empty texts.

    The languages are learned from the documents' own labels; without any, an error is raised.
    """
    model = train(docs)
    if not model.languages:
        raise ValueError("no document has both a text and a language label, so no language can be learned")
    return _whole(identify(_packed(docs), model).where(~F.col("rejected")), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur elsewhere in the corpus; characters cut in half go with them."""
    cut = remove_repeats(_packed(docs)).withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept_text")))
    return _whole(cut, docs.columns).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into sequences that mix the sources evenly, whatever their sizes."""
    return pack(docs, tokenizer(BYTE_TOKENIZER), targets={}, other=1.0, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("repeated-passage removal", without_repeats),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; results lie under the checkpoint folder."""
    docs = table(spark, folder, "documents")
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
