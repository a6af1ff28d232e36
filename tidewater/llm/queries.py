"""Ready corpus jobs of ``(spark, tables_dir)`` with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import collocations, decontaminate, language, license_rules, licenses, line_rules, near_dedup, packing, quality, repeated_spans, token_files, toxicity, url_rules
from tidewater.llm.rows import held_out, row_key
from tidewater.llm.tokenization import tokenizer_file
from tidewater.session import prepare, read_table, run_dir


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, up to two changed words in 13."""
    prepare(spark)
    return decontaminate.overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    prepare(spark)
    judged = line_rules.judge(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "common_chars"
    )


URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every stored page by the rule list on its address."""
    prepare(spark)
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list them as read back from the files."""
    prepare(spark)
    folder = run_dir(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    parts = token_files.write(docs, tokenizer_file("word_bpe_49k.json"), folder, end_id=2)
    return token_files.read(parts, folder)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 ids, one row per piece."""
    prepare(spark)
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies (0.85 on three-word shingles) that each document belongs to."""
    prepare(spark)
    found = near_dedup.components(read_table(spark, tables_dir, "documents"), width=3, similarity=0.85)
    return found.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when 400-byte passages that stand elsewhere are removed."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    found = repeated_spans.repeated(docs, 400).drop("kept_text")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", row_key().alias("key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["start"])
    return whole.join(found, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    models = language.learn(docs.where(~held_out()))
    return language.identify(docs, models).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits", "rejected")


def learned_quality(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """The quality model of the stored labels, without those of held-out documents."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return quality.learn(read_table(spark, tables_dir, "documents"), labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    prepare(spark)
    scored = quality.score(read_table(spark, tables_dir, "documents"), learned_quality(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with disguised words restored."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.learn(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    prepare(spark)
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


#: Phrases that a reader of the report counts by place, whatever longer notice holds them.
NAMED_PHRASES = ["cc by", "general public license", "all rights reserved"]


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and copyright notices of every document, and the places of the three most
    common phrases."""
    prepare(spark)
    scanned = licenses.scan(read_table(spark, tables_dir, "documents"))
    named = F.array(*[F.lit(r["rank"]) for r in license_rules.rules() if r["pattern"] in NAMED_PHRASES])
    base = scanned.withColumn("base", F.filter("found", lambda x: F.array_contains(named, x["rank"])))
    base_labels = F.array_distinct(F.col("base.label"))
    return base.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("labels", base_labels)), ",").alias("labels"),
        "score",
    )
