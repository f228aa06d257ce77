"""Jobs that run the operators on a directory of tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultmart.llm import byte_bpe, quality_rules
from faultmart.llm.corpus import Corpus, in_fold, tokenizer_file
from faultmart.llm.fingerprints import as_hex
from faultmart.llm.language_model import score_documents
from faultmart.llm.line_quality import fit_quality
from faultmart.llm.near_duplicates import near_duplicate_groups
from faultmart.llm.packing import tokenize_and_split, pack_pieces
from faultmart.llm.resharding import Shards, document_size, reshard
from faultmart.llm.selection import filter_by_ids
from faultmart.llm.toxicity import fit_toxicity
from faultmart.llm.word_tokenizer import WordTokenizer
from faultmart.sources.scratch import create_scratch_folder

SHARDS = 24
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Classifiers predict 1 for scores at or above this threshold.
SCORE_THRESHOLD = 0.3


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run `quality_rules.evaluate_quality` with the documents labelled good as the trusted set."""
    trusted_docs = filter_by_ids(docs, labels.filter("quality = 1"), "left_semi")
    return quality_rules.evaluate_quality(
        docs, quality_rules.fit_log_ratios(trusted_docs, docs)
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece to a sequence, replacing its token ids with their CRC-32."""
    tokenizer = WordTokenizer(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    pieces = tokenize_and_split(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, filter results and similarity to trusted text."""
    corpus = Corpus(spark, sf_dir)
    return apply_quality_rules(corpus.documents, corpus.labels).select(
        "doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "log_ratio"
    )


def shard_placement(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Reshard the documents into 24 equal shards and read back each document's shard and slot.

    Rewritten files and the manifest go to the new directory `root`, or to scratch by default.
    """
    old_shards = Shards.of_table(spark, Corpus(spark, sf_dir).path("documents"), SHARDS)
    new_shards, _ = reshard(
        old_shards, SHARDS, root or create_scratch_folder(spark, "shards").path
    )
    return new_shards.read().select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (2-bit radius)."""
    groups = near_duplicate_groups(Corpus(spark, sf_dir).documents)
    return groups.withColumn("fingerprint", as_hex(F.col("fingerprint"))).drop(
        "text_hash"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with 10% held out."""
    scored = score_documents(Corpus(spark, sf_dir).documents, training=~in_fold(0, 10))
    metric_cols = scored.drop("doc_id", "training").columns
    return scored.selectExpr("doc_id", "NOT training AS held_out", *metric_cols)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, with 25% of the labels held out."""
    corpus = Corpus(spark, sf_dir)
    held_out = in_fold(2, 4)
    model = fit_toxicity(corpus.documents, corpus.labels.filter(~held_out))
    return _select_predictions(model.score(corpus.documents), held_out)


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.read(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    encoded = byte_bpe.encode(Corpus(spark, sf_dir).documents, vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with 20% of the labels held out."""
    corpus = Corpus(spark, sf_dir)
    held_out = in_fold(0, 5)
    model = fit_quality(corpus.documents, corpus.labels.filter(~held_out))
    return _select_predictions(model.score(corpus.documents), held_out)


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document pieces into sequences of at most 4096 tokens."""
    return build_packing_plan(Corpus(spark, sf_dir).documents, tokenizer_dir)
