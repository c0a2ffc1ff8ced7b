"""Small synthetic corpora of random words for tests."""

import random
import zlib
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.helpers import create_df

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "an", "el"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï çödé 漢字 😀",
    "a\x00b \x0bc\u00a0d",
    "x" * 20_000,
    "<|endoftext|> <s>",
]

# Names that the operators use for their internal columns.
CLASHING_COLUMNS = [
    "key",
    "_key",
    "unwanted",
    "part",
    "size",
    "bytes",
    "words",
    "shingle",
    "document",
    "host",
    "label",
    "node",
]


def words(num_words, seed, syllables=SYLLABLES):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words, seed, syllables=SYLLABLES):
    """Generate random text in eight-word sentences."""
    tokens = words(num_words, seed, syllables)
    return " ".join(
        " ".join(tokens[start : start + 8]).capitalize() + "."
        for start in range(0, num_words, 8)
    )


def create_documents_df(spark, texts):
    """Create a ``doc_id, text`` DataFrame with ``CLASHING_COLUMNS`` from (id, text) pairs or auto-numbered texts."""
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_clashing_columns(
        create_df(spark, records, "doc_id long, text string").coalesce(3)
    )


def with_clashing_columns(df):
    return df.withColumns({name: lit("kept") for name in CLASHING_COLUMNS})


def read_table_rows(data_dir, name, *columns):
    """Read the given columns of a generated table as a list of row tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def shingles(text, shingle_words=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + shingle_words])
        for start in range(max(len(tokens) - shingle_words + 1, 1))
        if tokens
    }


def brute_force_components(records, shingle_words=5, min_percent=80):
    """Compute ``doc_id, n_shingles, component_id, n_links`` from all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, shingle_words) for doc_id, text in records}
    components, degrees = {doc_id: doc_id for doc_id in shingle_sets}, Counter()
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if 100 * min(len(left_set), len(right_set)) < min_percent * max(
            len(left_set), len(right_set), 1
        ):
            continue
        overlap = len(left_set & right_set)
        if 100 * overlap >= min_percent * (len(left_set) + len(right_set) - overlap):
            degrees.update([left_id, right_id])
            min_label, max_label = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    ]


def held_out_f1(predictions, data_dir, label_column, rare_label, fold):
    """Validate a classifier query's rows, folds and predictions, then return its held-out F1 on the minority class."""
    assert sorted(predictions["doc_id"]) == sorted(
        doc_id for (doc_id,) in read_table_rows(data_dir, "documents", "doc_id")
    )
    assert list(predictions["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % fold[1] == fold[0]
        for doc_id in predictions["doc_id"]
    ]
    assert (
        predictions["score"].between(0, 1).all()
        and (predictions["predicted"] == (predictions["score"] >= 0.3)).all()
    )
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", label_column))
    held_out = predictions[predictions["held_out"]].assign(
        truth=predictions["doc_id"].map(labels)
    )
    y_pred, y_true = (
        held_out.dropna()[column] == rare_label for column in ("predicted", "truth")
    )
    return 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum())
