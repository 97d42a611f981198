"""Helpers for building small synthetic test corpora."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(num_words, seed):
    """Generate ``num_words`` random words. Texts from different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiourstlnmdk", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_text_table(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame from ``texts``, with IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df, *extra_cols):
    """Add columns whose names collide with the operators' internal column names."""
    default_cols = (
        "id",
        "key",
        "_id",
        "_key",
        "_other_id",
        "count",
        "size",
        "root",
        "rank",
        "_choice",
        "_repeats",
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*default_cols, *extra_cols))
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
