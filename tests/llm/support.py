"""Edge-case documents and pure Python reference implementations of the operators. All texts are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from filmlake.llm.queries import read_table
from tests.support import get_data_dir, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_STOPWORDS = "the of and to in a is that".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random lowercase sentences in which about a third of the words are stopwords."""
    rng = random.Random(seed)

    def random_word() -> str:
        return (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.35
            else "".join(rng.choices("etaoinshrdlu", k=rng.randint(4, 8)))
        )

    return " ".join(
        random_word() + ("." if rng.random() < 0.08 else "") for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\ttwo\n",
    "12 34 !?",
    "🎬 Été\xa0naïf\u2028line\x85next \x00nul\x1c",
    "灯台の光、海を照らす。" * 40,
    "same line\nsame line\n\n\nsame line\r\n \n \n",
    "ha " * 3000,
    "x" * 200_000,
    generate_prose(0, 60_000),
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], **constant_columns: str | None
) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            dict(doc_id=doc_id, text=text, **constant_columns)
            for doc_id, text in enumerate(texts)
        ],
    )


def sample(spark: SparkSession, table_name: str, scale: str = "sf0.01") -> DataFrame:
    return read_table(spark, get_data_dir(scale), table_name)


def collect_column(df: DataFrame, column: str, sort_key: str = "doc_id") -> list:
    """Collect the values of ``column``, ordered by ``sort_key``."""
    return [
        row[1]
        for row in sorted(df.select(sort_key, column).collect(), key=lambda row: row[0])
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def find_similar_pairs(
    shingle_sets: dict[int, set], threshold: Fraction = Fraction(3, 4)
) -> list[tuple[int, int]]:
    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node_id: {node_id} for node_id in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node_id: min(component) for node_id, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
