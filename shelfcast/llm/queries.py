"""Jobs over a folder of Parquet tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import byte_pairs, line_dedup, mixing, neighbours, personal_data, phrases, resampling, search, sharding, simhash, token_counts, toxicity

SHARDS = 8
# Words in a shingle, and bits in which fingerprints of near duplicates differ at most.
SHINGLE, NEAR_BITS = 4, 4
# Weights of the sources in turn, the mix's size in terms of the input, and copies of a document at most.
SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES = (5.0, 2.0, 1.0), 1.5, 2
# Percent of the documents that are drawn towards the benchmark, and the seed of the draw.
DRAWN_PERCENT, DRAW_SEED = 10, 2024
# Occurrences that a phrase needs, and phrases listed for each language.
PHRASE_OCCURRENCES, PHRASES = 100, 2000
# Documents in which a line must be found to be dropped.
LINE_DOCUMENTS = 3


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts for each fixed kind and all spans."""
    documents = _documents(spark, tables_dir).select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.train_span_classifier(documents))
    fixed = F.filter("spans", lambda s: s["kind"] != "secret")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = {kind: F.size(F.array_remove(kinds, kind)) for kind in personal_data.PATTERNS}
    return found.select("row.doc_id", *((F.size("spans") - others).cast("long").alias(f"n_{kind}") for kind, others in counts.items()), F.sha2(_written(fixed), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with checksums of its ids and of what they decode to."""
    encoded = byte_pairs.encode_documents(_documents(spark, tables_dir), byte_pairs.default_rank_file())
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once another is appended."""
    placed = sharding.shard_documents(_documents(spark, tables_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    grouped = simhash.group_near_duplicates(_documents(spark, tables_dir), SHINGLE, NEAR_BITS, ["doc_id"])
    least = grouped.groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, F.col("group") == F.col("of")).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that a mix of the sources takes."""
    mix = mixing.mix_sources(_documents(spark, tables_dir), SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, 5)


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram token counts of every document."""
    return token_counts.count_tokens(_documents(spark, tables_dir), token_counts.default_model_file())


def more_like_this(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like every fiftieth one, by exact BM25 search."""
    documents = _documents(spark, tables_dir)
    asked = documents.filter("doc_id % 50 = 0").select(F.col("doc_id").alias("query"), "text")
    return search.similar_documents(documents, asked, 10)


def learning_rows(doc_id: Column) -> Column:
    """Which documents' labels may be learned from; the others are held out for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def toxicity_model(spark: SparkSession, tables_dir: str, documents: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model of the documents whose labels are not held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").filter(learning_rows(F.col("doc_id")))
    return toxicity.train_on_labels(documents, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out of learning."""
    documents = _documents(spark, tables_dir)
    scored = toxicity.score_documents(documents, toxicity_model(spark, tables_dir, documents), ["doc_id"])
    held_out = F.coalesce(~learning_rows(F.col("doc_id")), F.lit(False))
    toxic_words = F.size("spans").cast("long").alias("n_spans")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), toxic_words)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for the benchmark, and its rank in a sample drawn by it."""
    drawn = resampling.resample(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), DRAWN_PERCENT, DRAW_SEED)
    return drawn.withColumnRenamed("id", "doc_id")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_documents(spark, tables_dir), PHRASE_OCCURRENCES, PHRASES)


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them are dropped as shared, and a checksum of the rest."""
    cleaned = line_dedup.drop_shared_lines(_documents(spark, tables_dir), LINE_DOCUMENTS)
    return cleaned.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
