"""The corpus operators applied to whole tables of a data folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm import (
    decontamination,
    line_duplicates,
    mixing,
    near_duplicates,
    packing,
    piece_counts,
    pseudonyms,
    sharding,
    token_alignment,
    toxicity,
    url_filter,
    vector_neighbours,
    whitening,
)

#: Hosts and paths whose pages are fetched or left out whatever the model says.
SITE_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of 85 percent or more."""
    like = near_duplicates.Similarity(words=3, percent=85)
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), like)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; equal texts share a shard."""
    docs = _table(spark, data_dir, "documents")
    text = F.col("text")
    # Only sizes and hashes travel to the groups' shards, not the texts.
    rows = docs.select(
        "doc_id",
        sharding.text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        sharding.text_key(text).alias("text_key"),
    )
    placed = rows.join(sharding.shards_of_texts(docs, shards=8), "text_key").drop("text_key")
    return sharding.with_slot(placed).withColumn("grown_shard", F.lit(None).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 150 percent of all words takes from each document."""
    sized = mixing.sized_documents(_table(spark, data_dir, "documents"))
    mixed = mixing.with_copies(sized, mixing.mixing_rates(sized))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def _held_out(doc_id: Column) -> Column:
    """A fifth of all documents, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by a model that learned from the labels of four fifths of them."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.learn(docs, labels.where(~_held_out(F.col("doc_id"))))
    scores = toxicity.score_documents(docs, model)
    return scores.select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item in every document that holds it with at most a fifth of its words edited."""
    return decontamination.leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of each label among all embeddings, with a cosine of 0.93 or more."""
    return vector_neighbours.linked_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents hold: three or more lines, or long runs of sentences."""
    return line_duplicates.drop_repeated_passages(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or else by the learned model."""
    model = url_filter.learn(url_filter.read_examples(spark))
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), SITE_RULES, model)


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with personal numbers and dates replaced; keep ``key`` secret in production."""
    return pseudonyms.with_pseudonyms(_table(spark, data_dir, "documents"), key)


def document_piece_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Words and greedy word pieces of all documents; the vocabulary defaults to a model in ``TOKENIZER_DIR``."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = piece_counts.read_vocabulary(path)
    return piece_counts.count_pieces(_table(spark, data_dir, "documents"), *vocabulary, word_start=piece_counts.WORD_START)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on the 16 strongest uncorrelated directions, one row per vector and direction."""
    grid = whitening.on_grid(_table(spark, data_dir, "embeddings"))
    model = whitening.learn(grid)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (
        whitening.whitened(grid, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.tokenized_pieces(_table(spark, data_dir, "documents"), tokenizer_file or _tokenizer_file("word_bpe_49k.json"))
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def aligned_tokens(spark: SparkSession, data_dir: str, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common its token links are in the corpus."""
    piece_file = piece_file or _tokenizer_file("piece_bpe_32k.model")
    alignments = token_alignment.aligned(
        _table(spark, data_dir, "documents"), byte_file or _tokenizer_file("byte_bpe_50k.json"), piece_file
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.with_link_counts(alignments.withColumn("groups_sha256", digest).drop("groups"), piece_file)
