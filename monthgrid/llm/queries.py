"""Each operation applied to its whole table; every function takes (spark, folder)."""

from __future__ import annotations

from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthgrid.llm.byte_encoding import encode_texts
from monthgrid.llm.clustering import cluster_vectors
from monthgrid.llm.corpus import table
from monthgrid.llm.dataset_manifest import digest, prove
from monthgrid.llm.exact_dedup import mark_copies
from monthgrid.llm.near_dedup import mark_near_copies
from monthgrid.llm.packing import pack, token_pieces
from monthgrid.llm.personal_data import replace_personal_data
from monthgrid.llm.quality import fit, score
from monthgrid.llm.quality_rules import apply_rules
from monthgrid.llm.secret_scan import KINDS, find_secrets, listed
from monthgrid.llm.token_counts import count_tokens
from monthgrid.llm.url_reputation import host_and_path, judge_pages
from monthgrid.llm.vector_search import search

#: Documents that score less are left out.
QUALITY = 0.3
#: Which parts of the web are taken or left whatever their reputation.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with equal text."""
    return mark_copies(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    decoded = encode_texts(table(spark, folder, "documents"), decoded=True)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return pack(token_pieces(table(spark, folder, "documents")))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and place of the secrets in every document."""
    found = find_secrets(table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.transform("secrets", lambda s: s["live"]).alias("live"),
        "n_live",
        "n_repositories",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document; a fifth of the labels is held out to test them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return search(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    marks = mark_near_copies(table(spark, folder, "documents"))
    return marks.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "kept")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for personal data.

    The key comes from the setting ``spark.monthgrid.pseudonymKey``; set it to get the
    same pseudonyms in another run.
    """
    key = spark.conf.get("spark.monthgrid.pseudonymKey", None)
    return replace_personal_data(table(spark, folder, "documents"), key.encode() if key else token_bytes(32))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every page, by rules and by how good the documents from its host are.

    A page's path names the document taken from it, after the language.
    """
    pages = table(spark, folder, "pages")
    host, path = host_and_path(F.col("url"))
    labels = table(spark, folder, "labels").where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    source = F.regexp_extract(path, r"^/[a-z]+/(\d{1,18})", 1)
    outcomes = pages.select(host.alias("host"), F.when(source != "", source).cast("long").alias("doc_id")).join(labels, "doc_id")
    return judge_pages(pages, outcomes.select("host", (F.col("quality") == 1).alias("good")), RULES)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, of forty."""
    return cluster_vectors(table(spark, folder, "embeddings"))


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return apply_rules(table(spark, folder, "documents"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, with a proof for each, tried on a copy in which some were changed.

    In the copy one of seven documents has a character more in ``n_chars``; where
    that is known, the proof must fail.
    """
    docs = table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    count = F.col("n_chars").cast("decimal(20,0)")
    leaf, claim = (digest(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text")) for n in (count, count + 1))
    leaves = docs.select(F.col("lang").alias("run"), F.col("doc_id").alias("key"), leaf.alias("leaf"), F.when(changed, claim).otherwise(leaf).alias("claim"))
    proofs = prove(leaves)
    return proofs.select(
        F.col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
