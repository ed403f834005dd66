"""Helpers for building small synthetic test corpora."""

from random import Random

import pyarrow as pa

from tests.compare import collect_records

SYLLABLES = "ka lo mi nu re sa ti vo be da fu gi".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "one",
    "1234 #$% !!",
    "ΑΣ İstanbul e\u0301 J\u030c ß\u00a0ǅ 漢字。 😀\u200d😀 \x00\x01\x1c\x85 it's 'LL",
    "x" * 20_000,
    "echo " * 300,
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "a b bag bucket c class fields findings fingerprints first found hit_words ids item_ids kept "
    "kept_text key n_lines n_words passages place row score shard text_hash"
).split()


def generate_words(count, seed, syllables=SYLLABLES):
    rng = Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(count, seed, syllables=SYLLABLES):
    """Generate ``count`` random words, grouped into eight-word sentences."""
    words = generate_words(count, seed, syllables)
    return " ".join(
        f"{' '.join(words[start : start + 8])}.".capitalize()
        for start in range(0, count, 8)
    )


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholder words."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def create_documents_df(spark, texts, ids=None, **columns):
    """Create a documents DataFrame that includes ``CONFLICTING_COLUMNS``; ``ids`` default to 0..n-1."""
    columns = (
        dict.fromkeys(CONFLICTING_COLUMNS, pa.repeat("mine", len(texts))) | columns
    )
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).coalesce(2)


def collect_sorted_by_id(df):
    """Collect the rows sorted by ``doc_id``, nulls first."""
    return sorted(
        collect_records(df),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0),
    )


def select_fields(row, names):
    return {name: row[name] for name in names}
