"""Small test corpora. All texts defined here are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = [
    "an",
    "be",
    "ción",
    "do",
    "er",
    "fü",
    "ga",
    "he",
    "in",
    "lo",
    "mi",
    "ou",
    "st",
    "th",
]

# Synthetic edge cases: null and empty texts, unusual whitespace, Unicode and heavy repetition.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "solo",
    "  edges\tand\r\nbreaks  ",
    "no\xa0break space\x85stays\x1cinside",
    "nul\x00byte ▁mark ▁▁ ﬁ Ａ½ é 🚀 👩‍💻 设置 <s> </s> <0x41>",
    "a" * 3000,
    "ha " * 700,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc variant row score ids offsets decoded removed kept n_words size source_key block node "
    "content first group vector secrets redacted spans start turn page payload original _ __"
).split()


def generate_text(seed, num_words):
    """Generate text from random words of a few syllables, with skewed word frequencies."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join("the" if rng.random() < 0.1 else word for word in words)


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def make_edge_case_rows():
    """Build rows with edge-case and long texts, nulls, and duplicate texts, rows and ids."""
    shared_passage = generate_text("passage", 90)
    base_text = generate_text("story", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        replace_random_words(base_text, 1, 2),
        generate_text("long", 40_000) + " " + shared_passage,
    ]
    texts += [
        f"{generate_text(n, 60 + n)}\n{shared_passage}\n{generate_text(-n, 150)}"
        for n in range(1, 7)
    ]
    rows = [
        (
            7 * index - 20,
            text,
            [None, "en"][index % 2],
            [None, "b", "a", "b"][index % 4],
        )
        for index, text in enumerate(texts)
    ]
    duplicate_row = (2**40, generate_text("twice", 120), "en", "é")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (2**40, generate_text("other", 80), "de", "a"),
        (None, base_text, None, None),
    ]


def make_documents_df(spark, rows, clashing=False):
    """Create a multi-partition DataFrame from rows of id, text and optional language and source."""
    column_names = [column.split()[0] for column in SCHEMA.split(", ")]
    schema = pa.schema(
        dict.fromkeys(column_names, pa.string()) | {"doc_id": pa.int64()}
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_names, row)) for row in rows], schema
    )
    docs = spark.createDataFrame(arrow_table).repartition(3)
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES if clashing)
    )


def read_sample_rows(data_dir, table_name="documents"):
    """Read a sample table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
