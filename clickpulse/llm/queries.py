"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import (
    exact_dedup,
    fill_middle,
    jaccard_join,
    license_scan,
    lm_scoring,
    manifest,
    mixing,
    packing,
    quality_rules,
    secret_scan,
    token_counts,
    url_filter,
    warc,
)
from clickpulse.llm.storage import number_rows
from clickpulse.llm.url_filter import Rule
from clickpulse.sources.tables import read_table


URL_RULES = [
    Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"), Rule("block", "com/de/"),
]


def vocabulary(tokenizer_dir: str | None) -> dict[bytes, int]:
    """The vocabulary ``byte_bpe_50k`` of a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return packing.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def special_tokens(tokenizer_dir: str | None) -> dict[str, int]:
    """The special tokens that belong to ``vocabulary``."""
    return packing.read_special_tokens(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of ``documents`` in the flattest mix that reads no source more than twice."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id", "doc.source", "n_words", "weight", "pass", "place")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of ``documents``.

    The model learns from the documents whose ``crc32`` of the id as text is not
    2 modulo 7; of these, remainder 3 sets the mixture weights.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return lm_scoring.score_texts(
        read_table(spark, data_dir, "documents"),
        F.when(fold == 2, lm_scoring.HELD_OUT).when(fold == 3, lm_scoring.WEIGHING).otherwise(lm_scoring.COUNTED))


def counted_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words of ``documents`` and the pieces that longest match cuts them into."""
    return token_counts.count_pieces(read_table(spark, data_dir, "documents"), vocabulary(tokenizer_dir))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that ``documents`` name or quote."""
    return license_scan.scan_licences(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: ``doc_id, n_shingles, component_id``."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``documents`` packed into sequences of 2,048 tokens; one row for each piece."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary(tokenizer_dir), special_tokens(tokenizer_dir))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, and which row of it stays."""
    rows = number_rows(read_table(spark, data_dir, "documents"), scanned=True)
    digests = rows.select("row_id", F.sha2(exact_dedup.single_spaced(F.col("doc.text")).cast("binary"), 256).alias("text_sha256"))
    return exact_dedup.group_equal_texts(rows).join(digests, "row_id").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of ``documents`` and the verdict of rules learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality_rules.learned_rules(docs, read_table(spark, data_dir, "labels"))
    judged = quality_rules.verdicts(quality_rules.text_statistics(docs), rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URLs of ``pages``.

    Rules judge the URLs that they fit; a classifier that learns from a small
    table of those verdicts judges the others.
    """
    pages = read_table(spark, data_dir, "pages")
    rule = url_filter.matched_rule(URL_RULES, url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url")))
    labelled = pages.select("url", (rule["verdict"] == "block").cast("int").alias("blocked"))
    return url_filter.judge_urls(pages, URL_RULES, labelled)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pages`` written as web archives and read back through their index."""
    index, folder = warc.write_archives(read_table(spark, data_dir, "pages"))
    return warc.read_records(index, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document of ``documents`` with its proof in a hash tree, tried on a copy that was tampered with.

    In the copy, texts lose their capitals A-Z where 5 divides ``crc32`` of the id
    as text.  ``verified`` says whether a document of the copy still leads to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    copy = manifest.leaf_digest(*fields, F.when(tampered, lowered).otherwise(F.col("text")))
    paths = manifest.document_paths(docs, manifest.leaf_digest(*fields, "text"), [F.col("doc_id"), copy.alias("copy")])
    return paths.select(
        "doc_id", "leaf", "subroot", "root", manifest.path_digest("path").alias("proof_sha256"),
        manifest.folded("copy", "path").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` rearranged by lines to fill in the middle, as digests of the outputs and of the texts restored from them."""
    rows = fill_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of ``documents``: those in plain sight counted and digested, and the places of all."""
    plain = F.filter("secrets", lambda secret: secret["path"] == "")
    of_kind = lambda kind: F.size(F.filter("plain", lambda secret: secret["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).withColumn("plain", plain).select(
        "doc_id", *map(of_kind, secret_scan.KINDS), F.sha2(secret_scan.listed(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"), "n_closed")
