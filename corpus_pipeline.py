"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder with the tables
``documents``, ``labels`` and ``benchmark``. All stages but the last preserve their input columns.
See each stage's operator for how it handles nulls, empty texts and duplicate rows. All stages
accept empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.llm.boilerplate import remove_boilerplate
from chattally.llm.bpe import ByteBpe
from chattally.llm.decontamination import remove_contaminated
from chattally.llm.documents import read_corpus
from chattally.llm.near_duplicates import remove_near_duplicates
from chattally.llm.packing import split_into_pieces, pack
from chattally.llm.quality import is_held_out, filter_by_quality, train_quality_model
from chattally.llm.tasks import temporary_compressed_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    labels = read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality(docs, train_quality_model(docs, labels))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines shared by many sources only in their first document, then drop blank documents."""
    return remove_boilerplate(docs, keep_first=True).filter(F.col("text").rlike(r"\S"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    return pack(
        split_into_pieces(docs, ByteBpe.from_file()).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet tables."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_compressed_tables(spark, "corpus") as materializer:
        for _, stage in cleaning_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        # Packing materializes the pieces itself, so its result outlives the temporary tables.
        return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline under ``spark-submit`` and save the packed pieces."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the pieces, as Parquet")
    args = parser.parse_args(argv)
    run(SparkSession.builder.getOrCreate(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
