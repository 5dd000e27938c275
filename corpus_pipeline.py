"""Convert raw documents into a shuffled, weighted mix of token ids.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns,
regardless of name. No stage truncates long texts, and empty input produces empty output.

Usage: `python corpus_pipeline.py TABLES OUTPUT`, or the same arguments with `spark-submit`.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from formlearn.llm import byte_bpe
from formlearn.llm.language import fit_language_model
from formlearn.llm.mixing import plan_mix
from formlearn.llm.queries import RANK_FILE, SOURCE_WEIGHTS
from formlearn.llm.simhash import drop_near_duplicates
from formlearn.llm.tables import read_corpus
from formlearn.llm.toxicity import fit_toxicity_model
from formlearn.llm.vocabularies import tokenizer_path
from formlearn.runtime import scratch_path
from formlearn.session import build_session
from formlearn.sources.commits import RunOutputStore, compute_digest

# Write enough files for the last stage to run in parallel, even when the mix is small.
MIN_SHARDS = 32

_log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in `sf_dir`.

    Null texts, empty texts and duplicates of non-toxic rows are kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return fit_toxicity_model(read_corpus(spark, sf_dir, "documents"), labels).keep(
        docs
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or don't confidently match a language in `lang`.

    This includes null and empty texts. If no row has a `lang`, all texts with letters are kept.
    Duplicate rows get the same result.
    """
    return fit_language_model(docs).keep(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each group of exact or near duplicates.

    Identical rows are deduplicated, texts without words form one group, and rows with a null id
    are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight, up to three times each, and shuffle them.

    Each partition is one shard. Null is treated as a regular source, duplicate rows count once,
    and texts without words are never sampled.
    """
    mix = plan_mix(docs, SOURCE_WEIGHTS, min_shards=MIN_SHARDS)
    return mix.documents(whole=True, with_places=False)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its token `ids`, verified by decoding, and the count `n_tokens`.

    Existing columns with those two names are overwritten. Null and empty texts produce no ids,
    and duplicate rows are kept.
    """
    encoded_df = byte_bpe.encode(docs, tokenizer_path(RANK_FILE), verify=True)
    return encoded_df.drop("text").withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final result.

    Each stage writes a table named after it under `output`, which defaults to a path in the shared
    scratch directory. Tables become visible only when complete, so an interrupted run resumes at
    the first unfinished stage. An `output` written from different input files is rejected.
    """
    store = RunOutputStore(
        spark,
        output or scratch_path(spark, "corpus"),
        _input_fingerprint(spark, sf_dir),
    )
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = store.write(
            name, lambda tmp_path: stage(spark, docs, sf_dir).write.parquet(tmp_path)
        )
        _log.info("The stage %s is finished: %s", name, path)
        docs = spark.read.parquet(path)
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return compute_digest(files_df.select("path", "length", "modificationTime"))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a mix of token ids."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where each stage writes its table")
    args = parser.parse_args(argv)
    encoded_df = run(build_session("corpus pipeline"), args.tables, args.output)
    n_rows, n_tokens = encoded_df.agg(count("*"), F.sum("n_tokens")).first()
    print(f"{n_rows:,} documents, {n_tokens or 0:,} tokens")


if __name__ == "__main__":
    main()
