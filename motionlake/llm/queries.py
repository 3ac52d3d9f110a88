"""Queries that run each corpus operator on a directory of Parquet tables and report per document.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    log,
    sha2,
    size,
    transform,
    xxhash64,
)

from motionlake.llm import (
    byte_bpe,
    chat,
    decontamination,
    jaccard,
    language_id,
    language_model,
    line_dedup,
    mixing,
    prefix_trie,
    quality,
    repair,
    sharding,
    site_templates,
)
from motionlake.llm.digests import EMPTY_SHA256, compute_ordered_sha256
from motionlake.llm.frames import read_table, materialize_table
from motionlake.llm.text import in_fold, null_to_empty
from motionlake.llm.text_statistics import with_statistics

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = site_templates.with_main_text(
        pages, site_templates.find_templates(pages)
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_subtrees")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and report each document's line counts and a digest of its remaining text."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, sf_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations, then parse them back and hash the turns and the trained text."""
    parsed = chat.format_reply_trees(chat.as_reply_trees(turns)).select(
        "conv_id",
        "formatted",
        chat.parse_turns("formatted").alias("turns"),
        chat.extract_trained_text("formatted", "loss_mask").alias("trained"),
    )
    newline = lit("\n")
    turn_texts = transform(
        "turns", lambda t: concat(t["role"], newline, t["text"], newline)
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(turn_texts, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document passes the fixed rules and the rules learned from the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    statistics = materialize_table(with_statistics(docs).drop("text"), "statistics")
    rules = quality.learn_quality_rules(statistics, read_table(spark, sf_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    flagged = quality.with_quality_flags(statistics, rules)
    return flagged.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a 90% Jaccard threshold on three-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    clusters = jaccard.cluster_near_duplicates(
        docs, jaccard.SimilarityConfig(words=3, percent=90)
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute document log probabilities under n-gram and unigram models trained on an 80% split."""
    held_out = in_fold("doc_id", 5, 1).alias("held_out")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", held_out, "text")
    counts = language_model.count_ngrams(docs.filter("NOT held_out"))
    scored = language_model.with_model_scores(docs, counts)
    return language_model.with_unigram_scores(scored, counts).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and if so which one and where."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return decontamination.with_leaks(
        docs, read_table(spark, sf_dir, "benchmark")
    ).drop("text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix the size of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    mix = mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of roughly equal byte size."""
    text = null_to_empty("text")
    metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        sharding.stored_size(text).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    dimensions = [col("lang"), col("source"), log("size")]
    sharded = sharding.with_shards(
        materialize_table(metadata, "metadata"),
        col("size"),
        dimensions,
        col("text_hash"),
        SHARDS,
    )
    return sharding.with_slots(sharded, ["doc_id", "text_hash"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and language spans with a model trained on a 75% split."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 4, 2)
    )
    model = language_id.fit_languages(docs.filter("NOT held_out"))
    predictions = language_id.with_languages(
        docs.select("doc_id", "held_out", "text"), model
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def token_round_trips(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text.

    ``RANK_FILE`` is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = byte_bpe.Vocabulary.from_file(os.path.join(vocabulary_dir, RANK_FILE))
    encoded = byte_bpe.with_token_ids(
        read_table(spark, sf_dir, "documents"), vocabulary
    )
    return byte_bpe.with_decoded(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(_join_with_commas("token_ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shared_beginnings(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the conversation ids that end there."""
    trie = prefix_trie.build_trie(turns, ids)
    node_key = ["conv_id", "depth"]
    digests = compute_ordered_sha256(
        trie.ends, node_key, col("conv_ids")[0], _join_with_commas("conv_ids"), ","
    )
    return trie.nodes.join(digests, node_key, "left").select(
        *trie.nodes.drop("n_words").columns,
        _digest_or_empty().alias("ends_sha256"),
        "n_words"
    )


def repair_reports(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Report each conversation's faults and minimum-cost repair, with a digest of the repaired turns."""
    repairs = repair.repair_conversations(turns, ids)
    line = concat_ws(":", "role", "text")
    digests = compute_ordered_sha256(
        repairs.turns, ["conv_id"], col("turn"), line, "\n"
    )
    return repairs.report.join(digests, "conv_id", "left").select(
        *repairs.report.columns, _digest_or_empty().alias("repaired_sha256")
    )


def _join_with_commas(column_name: str) -> Column:
    return concat_ws(",", col(column_name).cast("array<string>"))


def _digest_or_empty() -> Column:
    return coalesce("sha256", lit(EMPTY_SHA256))
