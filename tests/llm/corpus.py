"""Small test corpora. All texts, insults and credentials are synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ba ke li mo nu ra se ti vo wu an en ér ñu ßo".split()
INSULTS = "nitwit", "blockhead", "dimwad", "scoundrel", "crétin"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted ids spans fingerprint identity shard slot node rn size key pool origin "
    "part toxic count content digest leaves before after decoded document salt"
).split()


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(
        word + sep for word, sep in zip(generate_words(seed, n_words), separators)
    ).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "Two  WORDS",
    "  blanks" + " " * 37 + "and\ttabs\r\n\n end \n",
    "it's 3.14, they'll say.Don't,ok ...  \u00a0x \u2003 y\u3000",
    "ÀÉ Straße ΟΔΟΣ. İ e\u0301 \u0301 日本語のテキスト 🙂👩‍👩‍👧 \U0001d11e\x00\x1f",
    "<s> </s> <unk> <0x41> <|endoftext|> \u2581 \u2581\u2581x \ufffd",
    "x" * 5_000,
    generate_text(0, 120_000),
]
# Includes a duplicate row, a duplicate id, a duplicate text and two null ids.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, "said twice"),
    (50, "said twice"),
    (50, "same id, other words"),
    (-7, "said twice"),
    (None, "no id at all"),
    (None, None),
]


def create_documents_df(spark, rows, n_partitions: int = 3) -> DataFrame:
    columns = list(zip(*rows)) or [[], []]
    table = pa.table(columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
    return spark.createDataFrame(table).repartition(n_partitions)


def create_embeddings_df(spark, rows) -> DataFrame:
    schema = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    return spark.createDataFrame(
        pa.table(list(zip(*rows)) or [[]] * 3, pa.schema(schema))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [1.0, -np.inf]]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using naive union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}
