"""Candidate detection and feature extraction for secret scanning.

The patterns deliberately favour recall. The random forest then separates keys from checksums,
identifiers and long words, using the features in ``FEATURE_NAMES``.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick

CONTEXT_CHARACTERS = 48
CONTEXT_WORD_COUNT = 3

# Known prefixes of provider-issued credentials.
PROVIDER_PREFIXES = (
    "-----BEGIN",
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "rk_live_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Keywords that indicate a credential, a benign identifier or a placeholder.
CREDENTIAL_WORDS = (
    "apikey",
    "auth",
    "authorization",
    "bearer",
    "credential",
    "credentials",
    "key",
    "pass",
    "passphrase",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
IDENTIFIER_WORDS = (
    "build",
    "checksum",
    "commit",
    "digest",
    "etag",
    "guid",
    "hash",
    "id",
    "integrity",
    "md",
    "order",
    "revision",
    "sha",
    "trace",
    "uuid",
    "version",
)
PLACEHOLDER_WORDS = (
    "changeme",
    "dummy",
    "example",
    "fake",
    "placeholder",
    "redacted",
    "sample",
    "xxxx",
    "your",
)
# Keywords of paths likely to contain credentials, and of paths prone to false positives.
CONFIG_PATH_WORDS = ("config", "credentials", "deploy", "env", "secrets", "settings")
BENIGN_PATH_WORDS = (
    "changelog",
    "docs",
    "examples",
    "fixtures",
    "lock",
    "sum",
    "test",
    "tests",
)

CANDIDATE_PATTERN = re.compile(
    r"""
    (?P<block>-----BEGIN[A-Z ]{0,20}\ PRIVATE\ KEY-----[\w+/=\s]{16,}(?:-----END[A-Z ]{1,40}-----)?)
    | ://[^\s:/@]{1,64}:(?P<login>[^\s/@]{4,256})@
    | (?i:pass(?:word|wd|phrase)|pwd|secret|token|key)["']?[ \t]{0,8}[:=][ \t]{0,8}["']?
      (?P<assigned>[^\s"',;]{6,})
    | (?<![\w+/-])(?P<run>[\w+/-]{16,}(?:\.[\w-]{16,})*(?:={1,2}(?![\w"']))?)
      (?![\w+/=-])
      # A long name that is being assigned a credential is left to the branch above.
      (?!(?<=(?i:ord|swd|ase|pwd|ret|ken|key))["']?[ \t]{0,8}[:=])
    """,
    re.ASCII | re.VERBOSE,
)

CHAR_CLASSES = "aA0-"
CHAR_CLASS_TABLE = str.maketrans(
    {
        code: (
            "a"
            if char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else "-"
        )
        for code, char in enumerate(map(chr, range(128)))
    }
)
CLASS_TRANSITIONS = list(product(CHAR_CLASSES, repeat=2))
FEATURE_NAMES = (
    "length",
    "entropy",
    "hex_share",
    "class_change_share",
    "neighbouring_code_share",
    *(f"transition_{first}{second}" for first, second in CLASS_TRANSITIONS),
    "dictionary_coverage",
    "provider_prefix",
    "stand_in",
    "settings_path",
    "harmless_path",
    "assigned",
    "in_url",
    "credential_word_nearness",
    "identifier_word_nearness",
    "credential_word_after",
    "stand_in_word_near",
)


class Finding(NamedTuple):
    """A candidate secret, the text immediately before and after it, and its document's path."""

    value: str
    before: str
    after: str
    path: str


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the non-overlapping spans of all candidates in ``text``, as code point offsets."""
    return (match.span(match.lastgroup) for match in CANDIDATE_PATTERN.finditer(text))


def extract_finding(text: str, start: int, end: int, path: str) -> Finding:
    """Extract the candidate at the given span along with its surrounding context."""
    before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    return Finding(text[start:end], before, text[end : end + CONTEXT_CHARACTERS], path)


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", text)]


def _proximity_score(words_by_distance: list[str], keywords: tuple[str, ...]) -> float:
    return next(
        (
            1 / distance
            for distance, word in enumerate(words_by_distance, 1)
            if word in keywords
        ),
        0.0,
    )


class FeatureExtractor:
    """Computes the ``FEATURE_NAMES`` vector of a finding, given a dictionary of lowercase words."""

    def __init__(self, dictionary: Iterable[str]):
        self._dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in (*dictionary, *CREDENTIAL_WORDS, *PLACEHOLDER_WORDS):
            self._dictionary.add_word(word)
        self._dictionary.make_automaton()

    def coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        lowered = value.lower()
        covered = bytearray(len(lowered))
        for last_index, length in self._dictionary.iter(lowered):
            covered[last_index + 1 - length : last_index + 1] = b"\1" * length
        return covered.count(1) / max(len(lowered), 1)

    def __call__(self, finding: Finding) -> list[float]:
        value = finding.value
        length = max(len(finding.value), 1)
        ascii_bytes = value.encode("ascii", "replace")
        transition_counts = Counter(
            pairwise(ascii_bytes.decode().translate(CHAR_CLASS_TABLE))
        )
        words_before = _split_words(finding.before)[::-1][:CONTEXT_WORD_COUNT]
        words_after = _split_words(finding.after)[:CONTEXT_WORD_COUNT]
        path_words = _split_words(finding.path)
        features = [
            len(value),
            sum(count * math.log2(length / count) for count in Counter(value).values())
            / length,
            1 - len(ascii_bytes.translate(None, b"0123456789abcdefABCDEF")) / length,
            sum(
                count
                for (first, second), count in transition_counts.items()
                if first != second
            )
            / length,
            sum(abs(first - second) <= 1 for first, second in pairwise(ascii_bytes))
            / length,
            *(
                transition_counts.get(transition, 0) / length
                for transition in CLASS_TRANSITIONS
            ),
            self.coverage(value),
            value.startswith(PROVIDER_PREFIXES),
            any(word in value.lower() for word in PLACEHOLDER_WORDS),
            any(word in CONFIG_PATH_WORDS for word in path_words),
            any(word in BENIGN_PATH_WORDS for word in path_words),
            finding.before.rstrip("\"' \t").endswith(("=", ":")),
            finding.after.startswith("@") and "://" in finding.before,
            _proximity_score(words_before, CREDENTIAL_WORDS),
            _proximity_score(words_before, IDENTIFIER_WORDS),
            _proximity_score(words_after, CREDENTIAL_WORDS),
            any(word in PLACEHOLDER_WORDS for word in words_before + words_after),
        ]
        return list(map(float, features))
