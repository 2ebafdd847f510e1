"""Corpus preparation: from landed documents to clean, de-duplicated token ids.

``run`` applies the stages in order.  Each stage takes what the one before it
kept, and its result is written as Parquet and read again, so a stage can be
repeated alone.  Documents keep their columns until the last stage.  Rows with
null texts count as empty, and extra columns are carried along.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, pieces, pii, simhash, toxicity
from tidemark.llm.common import scratch_path, table
from tidemark.llm.queries import tokenizer_file, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity_model(spark, docs, root)
    return docs.filter(toxicity.score(F.col("text"), model, spark) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows without an id stay only where no copy has one; of rows that repeat an id and text, one stays.
    """
    place = "_place"
    while place in docs.columns:
        place += "_"
    placed = docs.withColumn(place, F.struct(F.col("doc_id").isNull().alias("last"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                                             F.xxhash64("text").alias("text")))
    groups = simhash.near_duplicates(placed, key=place, shingle=3, max_bits=2)
    kept = groups.filter(F.col(place) == F.col("component_id")).select(place).distinct()
    return placed.join(kept, place).dropDuplicates([place]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth of the words repeats benchmark items."""
    found = decontaminate.contamination(F.col("text"), table(spark, root, "benchmark"), window=13, share=20)
    return docs.filter(~found["contaminated"])


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs, pii.fit(docs)).withColumn("n_chars", F.length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sampled piece ids of all documents, and whether they decode to the text."""
    codec = pieces.PieceCodec(spark, tokenizer_file("piece_bpe_32k.model"))
    return (docs.select("doc_id", "lang", "source", codec.encode(F.col("doc_id"), F.col("text")).alias("found"))
            .select("doc_id", "lang", "source", "found.ids", "found.lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The corpus after all stages."""
    docs = table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
