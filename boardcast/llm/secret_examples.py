"""Synthetic labelled findings for bootstrapping the model when no reviewed findings exist yet.

Random strings in credential formats, and in formats that cause false positives, are injected into
text from the corpus. None of them is or ever was a working credential. Reviewed findings that match
``LABELLED_FINDING_SCHEMA`` can supplement or replace them.
"""

import random
import re
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boardcast.llm.secret_candidates import (
    Finding,
    find_candidate_spans,
    extract_finding,
)
from boardcast.sources.steps import sample_by_lowest_hash

LABELLED_FINDING_SCHEMA = pa.schema(
    {**dict.fromkeys(Finding._fields, pa.string()), "is_secret": pa.bool_()}
)

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits
UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
BASE64 = ALPHANUMERIC + "+/"

# (prefix, alphabet, length after the prefix) of provider-issued credentials.
PROVIDER_TOKEN_FORMATS = (
    ("AIza", ALPHANUMERIC + "_-", 35),
    ("AKIA", UPPER_ALPHANUMERIC, 16),
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase, 16),
    ("eyJ", ALPHANUMERIC + "_-", 120),
    ("ghp_", ALPHANUMERIC, 36),
    ("glpat-", ALPHANUMERIC, 20),
    ("hf_", string.ascii_letters, 34),
    ("sk-", ALPHANUMERIC, 48),
    ("sk_live_", ALPHANUMERIC, 24),
    ("xoxb-", ALPHANUMERIC + "-", 50),
)
# Line templates for credentials and for benign identifiers.
CREDENTIAL_TEMPLATES = (
    'token = "{}"',
    "password={}",
    "PASSWORD={}",
    "api_key: {}",
    '"secret": "{}"',
    "pwd = '{}'",
    "export ACCESS_TOKEN={}",
    "Authorization: Bearer {}",
    "postgres://app:{}@db.example.com",
)
IDENTIFIER_TEMPLATES = (
    "commit {}",
    "sha256: {}",
    'id = "{}"',
    "checksum={}",
    "trace id {}",
    "{}",
)
EXAMPLE_PATHS = (
    ".env",
    "config/settings.py",
    "docs/guide.md",
    "package-lock.json",
    "src/main.py",
)


def _random_string(chance: random.Random, alphabet: str, length: int) -> str:
    return "".join(chance.choices(alphabet, k=length))


def _generate_credential(chance: random.Random, words: list[str]) -> tuple[str, str]:
    """Return a line template and a fake credential to insert into it."""
    roll = chance.random()
    if roll < 0.35:
        prefix, alphabet, length = chance.choice(PROVIDER_TOKEN_FORMATS)
        template = (
            chance.choice(CREDENTIAL_TEMPLATES) if chance.random() < 0.3 else "{}"
        )
        return template, prefix + _random_string(chance, alphabet, length)
    if roll < 0.38:
        body = "\n".join(
            _random_string(chance, BASE64, 64) for _ in range(chance.randint(1, 12))
        )
        return "{}", f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
    if roll < 0.45:
        password = f"{chance.choice(words).title()}{chance.randint(100, 9999)}{chance.choice('!#$')}"
        return chance.choice(CREDENTIAL_TEMPLATES), password
    alphabet = chance.choice(
        [HEX, HEX, HEX.upper(), ALPHANUMERIC, BASE64, ALPHANUMERIC + "!#$%&*"]
    )
    return chance.choice(CREDENTIAL_TEMPLATES), _random_string(
        chance, alphabet, chance.randint(10, 48)
    )


def _generate_hard_negative(chance: random.Random, words: list[str]) -> tuple[str, str]:
    """Return a line template and a benign value that is likely to cause a false positive."""
    roll = chance.random()
    sampled_words = chance.choices(words, k=chance.randint(2, 6))
    if roll < 0.25:
        digest = _random_string(chance, HEX, chance.choice([16, 32, 40, 64]))
        value = chance.choice(
            [digest, digest.upper(), str(uuid.UUID(int=chance.getrandbits(128)))]
        )
        return chance.choice(IDENTIFIER_TEMPLATES), value
    if roll < 0.35:
        number = _random_string(chance, string.digits, chance.randint(16, 20))
        return chance.choice(["{}", "order {}"]), number
    if roll < 0.4:
        return 'integrity "sha512-{}=="', _random_string(chance, BASE64, 86)
    if roll < 0.6:
        name = "_".join(sampled_words[:2]).upper()
        placeholders = [
            f"YOUR_{name}",
            "x" * chance.randint(8, 32),
            f"${{{name}}}",
            "changeme",
        ]
        placeholders += [
            "*" * 8,
            "[REDACTED]",
            f"{sampled_words[0]}.{sampled_words[1]}()",
            sampled_words[0] + sampled_words[1],
        ]
        return chance.choice(CREDENTIAL_TEMPLATES), chance.choice(placeholders)
    apply_case = chance.choice([str, str.upper, str.capitalize, str.title])
    return "{}", chance.choice(["", "", "", "_", "-", "/"]).join(
        apply_case(" ".join(sampled_words)).split()
    )


def _generate_examples(passage: str, path: str, seed: int, count: int) -> list[dict]:
    rng, examples = random.Random(seed), []
    words = re.findall("[a-z]{3,}", passage.lower()) or ["sample", "value"]
    tokens = passage.split() or [""]
    for _ in range(count):
        is_secret = rng.random() < 0.5
        template, value = (
            _generate_credential if is_secret else _generate_hard_negative
        )(rng, words)
        insert_at = rng.randrange(len(tokens) + 1)
        prefix, suffix = template.split("{}")
        prefix = " ".join([*tokens[max(insert_at - 8, 0) : insert_at], prefix])
        text = prefix + value + " ".join([suffix, *tokens[insert_at : insert_at + 8]])
        example_path = rng.choice([path, rng.choice(EXAMPLE_PATHS)])
        examples += [
            extract_finding(text, start, end, example_path)._asdict()
            | {"is_secret": is_secret}
            for start, end in find_candidate_spans(text)
            if start < len(prefix) + len(value) and end > len(prefix)
        ]
    return examples


def generate_synthetic_findings(
    docs: DataFrame,
    path_col: str = "source",
    num_passages: int = 500,
    per_passage: int = 16,
    seed: int = 42,
) -> DataFrame:
    """Generate about ``num_passages * per_passage`` labelled findings from a seeded sample of docs.

    If there are fewer than ``num_passages`` documents, the sample is padded with empty passages.
    """
    sample_hash = F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")
    excerpts = docs.select(
        F.lit(0), sample_hash, F.make_valid_utf8(F.left("text", F.lit(2_000))), path_col
    )
    padding = docs.sparkSession.range(num_passages, numPartitions=1).select(
        F.lit(1), F.xxhash64("id", F.lit(seed)), F.lit(""), F.lit("")
    )
    sampled = sample_by_lowest_hash(excerpts, F.col("draw"), num_passages)
    padded = sampled.union(padding).toDF("spare", "draw", "prose", "path")

    def generate_batches(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            examples = _generate_examples(
                row["prose"] or "", row["path"] or "", row["draw"], per_passage
            )
            yield pa.RecordBatch.from_pylist(examples, LABELLED_FINDING_SCHEMA)

    passages = padded.orderBy("spare", "draw", "path").limit(num_passages)
    return passages.mapInArrow(
        generate_batches, from_arrow_schema(LABELLED_FINDING_SCHEMA)
    )
