"""Turn a table of documents into packed training sequences.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Every stage takes (spark, docs, sf_dir). Its output is checkpointed to Parquet and read back as the
next stage's input, so losing an executor never requires recomputing more than one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import jaccard_join, stages
from shelfline.llm.tables import DOCUMENTS
from shelfline.session import build_session
from shelfline.sources.archive import Archive
from shelfline.sources.scratch import Scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or is in an unknown language."""
    return stages.filter_known_languages(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. Documents without any are unchanged."""
    return stages.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return stages.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including upsampled copies, into 4096-token sequences."""
    return stages.pack_corpus(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments."""
    docs = Archive(spark, sf_dir).read_for_parsing(DOCUMENTS)
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
        scratch.release(keep_last=1)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
