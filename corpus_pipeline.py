"""From raw documents to token ids, as stages that each read what the one before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridvault.llm.byte_bpe import encode_documents
from gridvault.llm.jobs import documents
from gridvault.llm.language_id import UNDETERMINED, identify_languages
from gridvault.llm.line_dedup import dedup_lines
from gridvault.llm.mixing import mix_sources
from gridvault.llm.simhash_dedup import simhash_groups
from gridvault.llm.staging import Stage


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the identified language where ``lang`` is null, and drop documents without any letter.

    Without a single labelled document no language can be learned; then ``lang`` stays null and only texts without a letter go.
    Whole rows pass through the operator, so null and repeated ids are kept apart.
    """
    places = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != "text"}
    rows = docs.select(F.struct(*[docs[c].alias(p) for c, p in places.items()]).alias("doc_id"), "text", "lang")
    found = identify_languages(rows, F.lit(True), with_text=True).filter(
        (F.col("lang_pred") != UNDETERMINED) | F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    values = {c: F.col("doc_id")[p] for c, p in places.items()} | {"text": F.col("text")}
    values["lang"] = F.coalesce(values["lang"], F.nullif(F.col("lang_pred"), F.lit(UNDETERMINED)))
    return found.select(*[values[c].alias(c) for c in docs.columns])


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that stand earlier in the corpus; ``n_chars`` follows the text."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group; rows without an id stay only in groups without any.

    Rows are told apart by a number of their own, so each group keeps exactly one row, whatever ids are null or repeated.
    """
    rows = Stage(spark).keep(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = simhash_groups(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(F.min_by("row", first).alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix asks for: not at all, once or twice."""
    mixed = mix_sources(docs).filter("taken > 0")
    return mixed.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_documents(docs, with_ids=True)


STAGES = [
    ("language ID", name_languages),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage but the last is written and read again."""
    stage, docs = Stage(spark), documents(spark, sf_dir)
    for _, step in STAGES[:-1]:
        docs = stage.keep(step(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
