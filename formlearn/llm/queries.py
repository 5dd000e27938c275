"""Predefined queries that apply each operator to a full table in a data directory.

Each takes `(spark, data_dir)`. They return digests where the operators return texts or ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, sha2

from formlearn.llm import byte_bpe
from formlearn.llm.divergence import compute_source_divergences
from formlearn.llm.language import fit_language_model
from formlearn.llm.mixing import cyclic_weights, plan_mix
from formlearn.llm.ngram_model import fit_and_score
from formlearn.llm.quality import evaluate_quality
from formlearn.llm.simhash import near_duplicate_groups
from formlearn.llm.tables import read_corpus
from formlearn.llm.token_counts import count_tokens
from formlearn.llm.token_files import read_tokens, write_tokens
from formlearn.llm.top_k import quantize, top_inner_products
from formlearn.llm.toxicity import fit_toxicity_model
from formlearn.llm.url_filter import classify_urls
from formlearn.llm.url_rules import ALLOW, BLOCK, Rule
from formlearn.llm.vocabularies import tokenizer_path
from formlearn.runtime import scratch_path

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = cyclic_weights((1, 2, 3))
RANK_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024


def is_held_out(one_in: int = 4) -> Column:
    """Flag the holdout split, which is selected by `doc_id` hash and excluded from training."""
    return crc32(col("doc_id").cast("string")) % one_in == 2


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantised inner product."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, then read them back to build an index."""
    path = scratch_path(spark, "tokens")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_tokens(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    checksum = crc32("packed_ids").alias("ids_crc32")
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", checksum)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to character models trained on them."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing by `SOURCE_WEIGHTS`."""
    return plan_mix(read_corpus(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding `CONTEXT_TOKENS`."""
    docs = read_corpus(spark, data_dir, "documents")
    token_counts = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout split."""
    docs = read_corpus(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~is_held_out())).predict(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the first document of its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    docs = read_corpus(spark, data_dir, "documents")
    return byte_bpe.round_trip(docs, tokenizer_path(RANK_FILE)).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag toxic sentences; training excludes holdout labels."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())
    scores = fit_toxicity_model(docs, labels).score(docs)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, rejected line counts and `kept` flag."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return evaluate_quality(docs).drop("text", "clean_text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a trigram model trained on 6/7 of the documents."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = is_held_out(one_in=7)
    model, scores = fit_and_score(docs, held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its top 10 distinctive terms."""
    return compute_source_divergences(read_corpus(spark, data_dir, "documents"))
