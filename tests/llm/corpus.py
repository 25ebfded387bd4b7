"""Small test corpora. All texts, pages, addresses and numbers in these tests are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key id size label copies copy count kept spans start score lane lot rank leaf site nodes "
    "failure_bits n_words owner planned class_id a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\0",
    "🎲 é 日本語 x\x85y",
    "a\n\na\na \n",
    "1 2 3 4",
]


def documents(spark, rows):
    """Build a documents DataFrame with extra columns that conflict with internal names.

    Rows may omit trailing fields of the schema.
    """
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, list(rows)))


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words(seed, count, vocabulary=50_000):
    """Generate `count` pronounceable pseudo-words from a random seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def generate_text(seed, count):
    return " ".join(words(seed, count))
