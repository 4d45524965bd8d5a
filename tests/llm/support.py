"""Synthetic corpora and single-machine reference implementations of the operators."""

import random
import re
import string
from collections import defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from windtally.llm.tokenizing import resolve_vocabulary_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "key row node document cuts item group slot_group first_slot count n_lines a.b".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int, words_per_line: int = 0) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    step = words_per_line or n_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\x0b\x0c\r "),
    (4, "one"),
    (5, random_text(5, 80, 8)),
    (5, random_text(5, 80, 8)),
    (5, random_text(6, 70, 7)),
    (None, random_text(7, 60, 6)),
    (None, None),
    (-(2**63), "Ärger MIT \U0001f600 中文 \x00 <|endoftext|> é " * 3),
    (2**63 - 1, random_text(8, 60_000, 12)),
]


def create_documents_df(spark, rows, clashing: bool = False):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    if clashing:
        filler_values = [
            None if index % 3 == 0 else "theirs" for index in range(len(rows))
        ]
        columns |= dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(filler_values, pa.string())
        )
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def stored_rows(
    data_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    loaded = Tokenizer.from_file(resolve_vocabulary_path(name))
    loaded.encode_special_tokens = True
    return loaded


def encode_token_bytes(name: str, text: str | None, end_id: int) -> bytes:
    ids = tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4").tobytes()


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicate_groups(
    rows: list[tuple[int, str]], threshold_percent: int
) -> dict[int, int]:
    """Map each document to the smallest id in its connected component, using all-pairs Jaccard."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    neighbours = defaultdict(list)
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        sizes = sorted((len(left), len(right)))
        if 100 * sizes[0] >= threshold_percent * sizes[1] > 0:
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_percent * (
                sum(sizes) - intersection_size
            ):
                neighbours[left_id].append(right_id)
                neighbours[right_id].append(left_id)
    groups = {}
    for min_id in sorted(shingle_sets):
        stack = [min_id]
        while stack:
            if (doc_id := stack.pop()) not in groups:
                groups[doc_id] = min_id
                stack += neighbours[doc_id]
    return groups


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", get_physical_plan(df)
    )
