"""Predefined queries that run the corpus operators on a directory of tables."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import credentials, language, pii, quality, toxicity
from starcast.llm.embedding_dedup import find_near_duplicate_vectors
from starcast.llm.filters import toxicity_model
from starcast.llm.minhash import MinHashConfig, find_near_duplicate_groups
from starcast.llm.neighbours import GraphIndex
from starcast.llm.packing import pack_documents
from starcast.llm.sentence_pieces import SentencePieceModel
from starcast.llm.spans import format_spans
from starcast.llm.tables import (
    PACKING_TOKENIZER,
    PIECE_MODEL,
    is_held_out,
    read_table,
    tokenizer_path,
    training_labels,
)
from starcast.storage import stage


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails, IP addresses, card numbers and phone numbers in each document, and list all PII spans."""
    scanned = pii.find_pii(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        scanned,
        "personal_data",
        [recognizer.kind for recognizer in pii.MAIN_RECOGNIZERS],
    )


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secret assignments, access keys and hex strings in each document, and list all credential spans."""
    scanned = credentials.scan_credentials(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        scanned,
        "findings",
        [p.kind for p in credentials.CREDENTIAL_PATTERNS if p.is_strong],
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its monolingual segments. Training excludes held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.fit_language_model(docs.where(~is_held_out())).transform(
        docs
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        F.size("language.segments").alias("n_segments"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality.

    Training excludes held-out labels. The texts are read only once.
    """
    docs = read_table(spark, data_dir, "documents")
    text_stats = stage(
        docs.select("doc_id", quality.compute_text_statistics(docs).alias("statistics"))
    )
    model = quality.fit_quality_model(
        text_stats.join(training_labels(spark, data_dir, "quality"), "doc_id")
    )
    return _predict_labels(
        text_stats, model.score(text_stats, F.col("statistics")), quality.THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Training excludes held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    return _predict_labels(
        docs, toxicity_model(spark, data_dir).score(docs), toxicity.THRESHOLD
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    model = SentencePieceModel.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = model.encode_checked(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id", F.array_size("encoded.piece_ids").alias("n_pieces"), "encoded.*"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count (cosine similarity >= 0.9) and its connected component."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE sound AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b FROM sound a, sound b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.9),
reach(vec_id, other) AS (SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reach, links WHERE other = a)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using four-word shingles and a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashConfig(width=4)
    )


DOCUMENT_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL) c
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b WHERE 100 * c.n >= 80 * (x.n + y.n - c.n)),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM words UNION SELECT doc_id, b FROM reach, links WHERE other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _build_span_report(
    df: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a SHA-256 digest of the ``base_kinds`` spans, plus all spans formatted as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    return df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    )
