"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botscope.llm import (
    bit_planes,
    byte_pairs,
    contamination,
    fill_in_middle,
    language,
    line_index,
    line_quality,
    phrases,
    quality_rules,
    repeats,
    simhash,
    suffix_tree,
    warc,
)
from botscope.llm.texts import in_bucket
from botscope.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that also occur elsewhere, as a digest and as text."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=400)
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")  # a cut may have split a character
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    words = language.learn_words(docs.where(~in_bucket("doc_id", 4, 2)))
    found = language.identify_languages(docs, words)
    return found.select("doc_id", in_bucket("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    ids = byte_pairs.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), decode=True)
    return ids.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the written files."""
    docs = read_table(spark, tables_dir, "documents")
    return bit_planes.read_token_ids(bit_planes.write_token_ids(docs, tokenizer_file("word_bpe_49k.json"), end_id=2))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its score and the share of its shingles found."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return contamination.find_leaks(docs, items)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record type, size and digest of every page, read back from the archives written for it."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned decision list keeps it."""
    docs = read_table(spark, tables_dir, "documents")
    rules = quality_rules.fit_quality_rules(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def line_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = line_quality.fit_line_model(docs, labels.where(~in_bucket("doc_id", 3, 1)))
    scored = line_quality.score_documents(docs, model)
    return scored.select("doc_id", in_bucket("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a suffix tree learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scored = suffix_tree.score_texts(docs, docs.where(~in_bucket("doc_id", 5, 1)))
    return scored.select("doc_id", in_bucket("doc_id", 5, 1).alias("held_out"), *scored.columns[1:])


def middle_last_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digest of every document's fill-in-the-middle text, and a digest of the text rebuilt from it."""
    changed = fill_in_middle.restore(fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents")))
    digests = [F.sha2(c, 256).alias(f"{name}_sha256") for c, name in (("output", "output"), ("restored", "restored"))]
    return changed.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that a document of a smaller id holds as well."""
    cleaned = line_index.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of two or three words in every language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
