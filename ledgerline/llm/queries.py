"""Predefined queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe
from ledgerline.llm.chat_template import ChatTemplate, format_reply_trees
from ledgerline.llm.decontamination import flag_contamination
from ledgerline.llm.expressions import total_span_length
from ledgerline.llm.jaccard_join import cluster_similar_documents
from ledgerline.llm.language_id import identify_languages, train_language_model
from ledgerline.llm.merkle import build_manifest, compute_root_from_proof, leaf_digest
from ledgerline.llm.near_duplicates import cluster_near_duplicates
from ledgerline.llm.nearest_neighbours import calibrated_search
from ledgerline.llm.repeated_strings import remove_repeated_strings
from ledgerline.llm.reply_trees import turns_to_messages
from ledgerline.llm.secret_scan import (
    bootstrap_samples,
    find_secrets,
    train_secret_model,
)
from ledgerline.llm.sentence_spans import remove_repeated_sentences
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.vector_codes import compress_vectors
from ledgerline.operators.joins import Lookup
from ledgerline.sources.inputs import read_input
from ledgerline.sources.scratch import store
from ledgerline.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
LABELLED_EMBEDDINGS = Table(EMBEDDINGS.name, f"{EMBEDDINGS.schema}, label bigint")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its rule matches, and all spans."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    findings = find_secrets(
        docs, train_secret_model(bootstrap_samples(docs)), whole_matches=True
    )

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        entries = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    rule_matches = F.filter("secrets", lambda secret: secret["kind"] != "random")
    return findings.select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return cluster_near_duplicates(read_input(spark, data_dir, DOCUMENTS))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, and which ones."""
    docs = read_input(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return flag_contamination(docs, read_input(spark, data_dir, BENCHMARK)).drop("text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    return byte_bpe.round_trip(docs, byte_bpe.Vocabulary.load()).select(
        "doc_id",
        (F.length("packed_ids") / byte_bpe.PACKED_ID.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte strings; return per-document counts and a digest of kept bytes."""
    cleaned = remove_repeated_strings(read_input(spark, data_dir, DOCUMENTS))
    return cleaned.select(
        *_removal_counts(), F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every vector whose id is divisible by 20.

    ``held_out_recall`` is measured on queries not used for tuning, and is null if there are none.
    """
    vectors = read_input(spark, data_dir, EMBEDDINGS)
    top_k, calibration = calibrated_search(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )
    return top_k.withColumn(
        "held_out_recall", F.lit(calibration.held_out_recall).cast("double")
    )


def repeated_sentence_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen sentence runs and long passages removed."""
    cleaned = remove_repeated_sentences(
        read_input(spark, data_dir, DOCUMENTS), passage_words=51
    )
    return cleaned.select(*_removal_counts(), F.col("kept_text").alias("text"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 256 shards."""
    return assign_shards(read_input(spark, data_dir, DOCUMENTS), range(256))


def manifest_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle manifest entry and whether its proof matches the root.

    To demonstrate tamper detection, about one in seven is checked with ``n_chars`` increased by 1.
    """
    is_tampered = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(0)
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    overrides = {"n_chars": F.col("n_chars").cast("decimal(20)") + 1}
    tampered_leaf = F.when(
        is_tampered, leaf_digest(*[overrides.get(c, c) for c in fields])
    )
    docs = read_input(spark, data_dir, DOCUMENTS).withColumn("presented", tampered_leaf)

    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    proofs = build_manifest(docs, fields, carry=["presented"]).proofs()
    return proofs.select(
        "item.doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        compute_root_from_proof(F.coalesce("item.presented", "leaf"), "proof").alias(
            "folded_root"
        ),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 8-byte code and error, its label's total error and a codebook digest."""
    compression = compress_vectors(read_input(spark, data_dir, LABELLED_EMBEDDINGS))
    codebooks_csv = ",".join(map(str, compression.codebooks.ravel()))
    # Wrap the label in a struct to make the join null-safe.
    codes = store(compression.codes.withColumn("label", F.struct("label")))
    totals = Lookup(
        codes.groupBy("label").agg(F.sum("error").alias("label_error")), ["label"]
    )
    return totals.onto(codes, spread_by=["vec_id"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(codebooks_csv.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with an exact Jaccard join on 5-word shingles at an 80% threshold."""
    return cluster_similar_documents(read_input(spark, data_dir, DOCUMENTS))


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation in a flat table, parse it back, and return digests of the result."""
    formatted = F.col("formatted")
    parsed = format_reply_trees(turns_to_messages(turns), template=template).select(
        "conv_id",
        template.read_turns(formatted).alias("turns"),
        F.array_join(template.read_masked(formatted, F.col("loss_spans")), "").alias(
            "masked"
        ),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _removal_counts() -> list[Column]:
    return [
        F.col("doc_id"),
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
    ]
