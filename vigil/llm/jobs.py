"""The corpus jobs: each reads its tables from a folder and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.collocations import collocations
from vigil.llm.exact_search import top_k
from vigil.llm.graph_search import build_index, search, valid_vector
from vigil.llm.language import identify, train
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.near_vectors import near_vectors
from vigil.llm.packing import pack
from vigil.llm.perspectives import rotate_perspectives
from vigil.llm.pieces import decode, encode
from vigil.llm.repeats import remove_repeats
from vigil.llm.url_rules import judge_urls
from vigil.llm.web_archive import read_archives, write_archives
from vigil.llm.whitening import whiten

#: Host, path and verdict of the site rules that the crawl is filtered by.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by the site rules, to drop unwanted hosts before parsing."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once per speaker as training text with its loss mask."""
    return rotate_perspectives(table(spark, folder, "conversations"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 1,024 that mix the sources evenly, whatever their sizes."""
    return pack(table(spark, folder, "documents"), tokenizer(BYTE_TOKENIZER), targets={}, other=1.0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, learning from three quarters of the labelled ones.

    The other quarter, chosen by a checksum of the id, measures accuracy.
    """
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, then list what a reader of the archives finds."""
    return read_archives(write_archives(table(spark, folder, "pages")), with_payload=False).drop("url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, found through the graph index."""
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search(build_index(rows), rows.where("id % 20 = 0"), k=20)


def best_scored_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings that score highest with every fiftieth one, exactly, in integers of 1/256."""
    rows = table(spark, folder, "embeddings").where(
        F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    scaled = rows.select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x, i: i).alias("terms"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("weights"),
    )
    return top_k(scaled, scaled.where("id % 50 = 0"), k=5)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, with digests that show whether texts survive the round trip."""
    model = tokenizer(PIECE_MODEL)
    docs = encode(table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    return decode(docs, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their word pairs, directly or through others, as groups."""
    return near_duplicates(table(spark, folder, "documents"), size=2, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that occurs twice in the corpus, and tell what is left."""
    docs = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place along the four directions in which embeddings vary most, each with unit variance."""
    rows = whiten(table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding", most=4)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one")
    return rows.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
        F.col("one.whitened").alias("whitened"), F.col("one.explained").alias("explained"), "identity_error",
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of two or three words in each language of the corpus."""
    return collocations(table(spark, folder, "documents"), most_words=3, least=10, best=2000)


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings within a cosine of 0.9 of one another, directly or through others, as groups."""
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return near_vectors(rows, similarity=0.9).withColumnRenamed("id", "vec_id")
