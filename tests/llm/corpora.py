"""Small test corpora. All texts are synthetic."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "score kept row key hash word words item size bin fill offset sequence_id length place"
    " version line component_id statistics label ids claim payload counted doc"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE\n",
    "É é ẞ İ ΟΔΟΣ é ́",
    "no break wide\u0085next\u001cfile",
    "日本語のテキスト 😀😀 𝒜 ٣٤ ½ ՘",
    "nul\x00byte \x7f",
    "It's we'RE ''s 'll'd ' s",
    "a<|endoftext|>b <|ENDOFTEXT|>  <|endoftext|><|startoftext|>",
    "  two  spaces \n\n three\t\ttabs   ",
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text):
    return (text or "").translate(_LOWER_CASE)


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def generate_prose(seed, num_words):
    """Generate sentences of random pseudo-words, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wa en or al".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def replace_words(text, positions, prefix="x"):
    """Replace each word at ``positions`` with ``prefix`` followed by its index."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def create_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(rows, schema)
    extra_columns = [
        f"'extra' AS `{name}`" for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns).coalesce(4).checkpoint()


def sort_nulls_last(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
