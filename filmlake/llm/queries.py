"""Queries that run the corpus operators on an input folder's tables with the project's standard settings.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text). For operators with large outputs, the query returns
lengths and digests instead, which can be used to compare runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from filmlake.llm import (
    bpe,
    chat,
    dedup,
    extraction,
    jaccard,
    language,
    mixing,
    pii,
    pii_patterns,
    quality,
    urls,
)
from filmlake.llm.pii_examples import generate_synthetic_examples

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Each source is weighted by its size raised to this power, which upsamples small sources.
MIXING_EXPONENT = 0.5
URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, distances to its language profile and pass/fail flags."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality.evaluate_quality(
        documents, quality.fit_language_profiles(documents)
    ).drop("text", "lang")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation for training, then parse it back and hash its turns and loss text."""
    return chat.parse_and_digest(chat.format_conversations(conversations))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.75)."""
    return jaccard.find_near_duplicates(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    return urls.apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    tokenizer = load_tokenizer(spark)
    decoded_df = tokenizer.decode(
        tokenizer.encode(read_table(spark, folder, "documents"))
    )
    return decoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus counts and a digest of the pattern matches."""
    documents = read_table(spark, folder, "documents")
    pii_df = pii.detect_pii(
        documents, pii.fit_tagger(generate_synthetic_examples(documents))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_patterns.KINDS
        ),
        sha2(format_spans(filter_spans(*pii_patterns.KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus to its original size with reweighted sources, in shuffled order."""
    return mixing.mix_sources(
        read_table(spark, folder, "documents"),
        mixing.temperature_weights(MIXING_EXPONENT),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    documents = read_table(spark, folder, "documents")
    predictions_df = language.identify_languages(
        documents, fit_language_model(documents)
    )
    return predictions_df.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return dedup.find_exact_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each page, removing its host's template boilerplate."""
    pages = read_table(spark, folder, "pages")
    return extraction.extract_text(pages, extraction.infer_templates(pages))


def load_tokenizer(spark: SparkSession, folder: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer(
        spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def fit_language_model(documents: DataFrame) -> language.LanguageModel:
    """Train a language classifier on the documents, excluding the holdout set used for evaluation."""
    return language.fit_language_classifier(documents.filter(~_is_holdout()))


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
