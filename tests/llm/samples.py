"""Small test corpora. All text is synthetic."""

import random
import re
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starloom.llm.corpus import TABLE_SCHEMAS
from starloom.llm.tokens import Vocabulary
from tests.support import make_arrow_table, make_df

SCHEMAS = {
    name: ", ".join(f"{column} {data_type}" for column, data_type in columns.items())
    for name, columns in TABLE_SCHEMAS.items()
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key size row rows shard slot partition kept score n_words peers node tokens ids start
    n_tokens component_id digest payload vector target first copies document notices""".split()


def generate_text(seed, n_words):
    """Generate deterministic, punctuated text from ``n_words`` synthetic words."""
    rng = random.Random(seed)
    syllables = "an ber cho da el fi gu ha in jo ka lu mo ne or pi ra su ti ve".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents():
    """Build documents with nulls in every column, empty and long texts, and duplicate rows and IDs."""
    return [
        *[
            document(100 + n, generate_text(n, 20 + 13 * n), "en", f"s{n % 4}")
            for n in range(40)
        ],
        document(1, None),
        document(2, ""),
        document(3, " \t\r\n\x0b\x0c"),
        document(4, "One"),
        document(5, "ONE"),
        document(
            6, "Ünï cödé 🙂 漢字 <|endoftext|> nul\x00byte ́x it's 1234", None, None
        ),
        document(7, generate_text(7, 30_000), "de", "é"),
        document(8, "x" * 20_000, "de", ""),
        *[document(9, generate_text(90, 50))] * 3,
        document(10, generate_text(91, 60)),
        document(10, generate_text(92, 70), None, None),
        document(None, generate_text(93, 40)),
        document(None, generate_text(90, 50)),
        (None, None, None, None, None),
        (-(2**63), generate_text(94, 25), "en", "web", None),
        document(2**63 - 1, generate_text(95, 25)),
    ]


def make_documents_df(spark, rows):
    return make_df(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(output_dir, **tables):
    """Write all corpus tables to ``output_dir`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


@cache
def _tokenizer():
    return Tokenizer.from_str(Vocabulary.load().definition)


def token_ids(text):
    return _tokenizer().encode(text or "", add_special_tokens=False).ids + [2]


def checksum(ids):
    return crc32(np.array(ids, "<u4"))


def connected_components(num_nodes, edges):
    """Return the smallest node in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return [find(node) for node in range(num_nodes)]


def min_ids_by_component(ids, roots):
    """Return the minimum non-null ID in each row's component, or None if there is none."""
    min_id_by_root = {}
    for row_id, root in zip(ids, roots):
        if row_id is not None:
            min_id_by_root[root] = min(row_id, min_id_by_root.get(root, row_id))
    return [min_id_by_root.get(root) for root in roots]
