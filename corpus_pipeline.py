"""Clean a document table for language-model training and turn it into tokens.

Each stage takes the rows that the one before it kept.  All but the last
return the columns of ``documents`` and a ``row_key``, by which they decide and
join; ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.benchmarks import find_contamination
from tabulon.llm.credentials import redact_secrets
from tabulon.llm.jaccard import similar_documents
from tabulon.llm.language import UNDETERMINED, identify_language, train_language_model
from tabulon.llm.queries import encode_table
from tabulon.llm.store import stored
from tabulon.sources.tables import read_table


#: The column that tells rows apart, whatever their ``doc_id`` is.
KEY = "row_key"


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language; those that lack a language label get the predicted one.

    If no document has a label, all texts with a letter stay, without a language.
    Every row gets its ``row_key`` here, which holds once the result is written.
    """
    keyed, model = docs.withColumn(KEY, F.monotonically_increasing_id()), train_language_model(docs)
    if not model.families:
        return keyed.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(keyed, model, lang_out="_predicted", score_out="_score")
    return found.where(F.col("_predicted") != UNDETERMINED).withColumn("lang", F.coalesce("lang", "_predicted")).select(*docs.columns, KEY)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies keep the document with the least id; one without an id only if all lack it."""
    groups = similar_documents(docs, words=5, percent=80, id_col=KEY).select(F.col("doc_id").alias(KEY), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY)
    first = stored(groups.join(docs.select(KEY, "doc_id"), KEY).groupBy("component_id").agg(F.min(order)[KEY].alias(KEY)).select(KEY))
    return docs.join(first, KEY, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = stored(find_contamination(docs, read_table(spark, sf_dir, "benchmark"), id_col=KEY).select(F.col("doc_id").alias(KEY)).distinct())
    return docs.join(found, KEY, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_table(docs, key_col=KEY).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("identify language", keep_identified),
    ("join near copies", keep_one_of_similar),
    ("drop benchmark texts", drop_contaminated),
    ("mask secrets", mask_secrets),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the written result of the one before it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
