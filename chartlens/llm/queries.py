"""Queries that run the corpus operators on a directory of tables, with reference SQL for some."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.llm import bpe
from chartlens.llm.embedding_dedup import LinkSearchConfig, find_near_duplicate_vectors
from chartlens.llm.exact_dedup import find_exact_duplicates
from chartlens.llm.language import LanguageModel, fit_language_model, identify_languages
from chartlens.llm.lexical_search import search_documents
from chartlens.llm.main_text import extract_main_text
from chartlens.llm.packing import pack_batches, token_count
from chartlens.llm.quality import QualityModel, fit_quality_model, score_quality
from chartlens.llm.simhash import find_near_duplicates
from chartlens.llm.token_counts import count_tokens
from chartlens.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from chartlens.llm.vocabulary import read_vocabulary

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

EXACT_COPIES_SQL = r"""
WITH evened AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM evened
WINDOW equal AS (PARTITION BY text)
"""

LEXICAL_MATCHES_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), counts AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df, count(DISTINCT id) OVER () AS docs,
           sum(count(*)) OVER () AS all_terms
    FROM terms WHERE NOT is_item GROUP BY id, term
), points AS (
    SELECT doc_id, term, 50 + (50 * n * docs) // all_terms AS m,
           floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
               * ((1000000000 * tf) // (1000 * tf + 20 * m)) AS points
    FROM counts
)
SELECT id AS item_id, row_number() OVER (PARTITION BY id ORDER BY sum(points) DESC, doc_id) AS rank,
       doc_id, sum(points)::BIGINT AS score
FROM (SELECT DISTINCT id, term FROM terms WHERE is_item) JOIN points USING (term)
GROUP BY id, doc_id HAVING score > 0
QUALIFY rank <= 50
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of the corpus never trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the documents outside the holdout set."""
    return fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out())
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labels outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and are linked by cosine similarity of at least 0.98."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(
        embeddings, label="label", search=LinkSearchConfig(threshold=0.98)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page as a single line."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    texts = pages.select("page_id", "url", F.array_join("blocks", " ").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, and report the matching rule."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalization."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, flagging holdout rows for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    predicted = identify_languages(docs, train_language_model(spark, data_dir))
    return predicted.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, flagging holdout rows for evaluation."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by SimHash fingerprints within a Hamming distance of 2."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the digests of its token ids and decoded text."""
    vocabulary = read_vocabulary(rank_file)
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.as_uint32("token_ids", vocabulary), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def training_batches(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Assign each BPE token sequence in the documents to a batch and slot."""
    num_tokens = token_count(spark, read_vocabulary(rank_file), "text")
    return pack_batches(read_table(spark, data_dir, "documents"), num_tokens)


def lexical_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by lexical match for each benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs, items, k=50)


def document_lengths(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context length ``limit``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)
