"""Detect and redact secrets using known patterns and randomness scoring.

Every long token is scored by the Markov models in ``markov`` to catch keys that no pattern matches.
Each text is scanned in full and independently, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridload.llm.markov import ALPHABET, RandomnessModel, find_token_spans
from gridload.llm.ragged import parent_indices
from gridload.llm.spans import TextBytes
from gridload.llm.tasks import PerWorker, map_documents, map_text


class _SecretPattern(NamedTuple):
    """A regex whose only capture group is the secret, and the secret's minimum length."""

    pattern: str
    min_length: int


# Known secret formats: values assigned to a sensitive name, access key ids and long hex strings.
_SECRET_PATTERNS = {
    "assign": _SecretPattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": _SecretPattern(r"(AKIA[A-Z0-9]+)", 20),
    "hex": _SecretPattern(r"([0-9a-f]{24,})", 24),
}
KNOWN_KINDS = tuple(_SECRET_PATTERNS)
RANDOM_KIND = "random"

# UUIDs look as random as keys but are public identifiers.
_UUID = r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_UUID_CHARS = 36
_FINDINGS_SCHEMA = (
    "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
)


class Secret(NamedTuple):
    """A detected secret's kind and span in code points, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Scanner for known secret patterns and random-looking tokens.

    A token of at least ``min_length`` characters is flagged if ``model`` scores it ``min_score``
    nats or more. The default requires odds of about 20,000 to 1, since most long tokens are
    harmless. UUIDs are not scored and are flagged only when assigned to a sensitive name. An
    assignment's span covers just the value, or starts at the name if ``with_names`` is set.
    """

    model: RandomnessModel
    min_length: int = 16
    min_score: float = 10.0
    with_names: bool = False

    def scan(self, texts: pa.Array) -> list[list[Secret]]:
        """Return each text's secrets, sorted by start and then in ``KNOWN_KINDS`` order."""
        findings = [[] for _ in range(len(texts))]
        matched_spans = set()
        for index, kind, match in _match_known_patterns(texts):
            findings[index].append(
                Secret(kind, *match.span(0 if self.with_names else 1))
            )
            matched_spans.add((index, *match.span(1)))
        for index, secret in self._random_tokens(texts):
            if (index, secret.start, secret.end) not in matched_spans:
                findings[index].append(secret)
        return [
            sorted(secrets, key=lambda secret: secret.start) for secrets in findings
        ]

    def redact(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Replace each secret, or each group of overlapping secrets, with ``placeholder``."""
        findings = self.scan(texts)
        has_secrets = pa.array([bool(secrets) for secrets in findings])
        redacted = [
            _redact_text(texts[i].as_py(), secrets, placeholder)
            for i, secrets in enumerate(findings)
            if secrets
        ]
        return pc.replace_with_mask(texts, has_secrets, pa.array(redacted, texts.type))

    def _random_tokens(self, texts: pa.Array) -> Iterator[tuple[int, Secret]]:
        indices = _matching_text_indices(
            texts, f"[{re.escape(ALPHABET)}]{{{self.min_length}}}"
        )
        batch = TextBytes(
            pc.replace_substring_regex(texts.take(indices), _UUID, " " * _UUID_CHARS)
        )
        tokens = find_token_spans(batch, self.min_length)
        is_random = self.model.scores(batch, tokens) >= self.min_score
        parents = parent_indices(tokens.counts)[is_random]
        text_offsets = batch.chars_before(batch.offsets[parents])
        starts = batch.chars_before(tokens.starts[is_random]) - text_offsets
        ends = batch.chars_before(tokens.ends[is_random]) - text_offsets
        for index, start, end in zip(
            indices[parents].tolist(), starts.tolist(), ends.tolist()
        ):
            yield index, Secret(RANDOM_KIND, start, end)


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``Secret`` structs, for each row of ``docs``.

    Secrets of the same kind never overlap, but different kinds may. A random token is not reported
    again if a known pattern matched exactly the same span. Null or empty text has no secrets.
    """
    shared = PerWorker(docs.sparkSession, lambda: scanner)
    return map_documents(
        docs,
        lambda ids, texts: {"doc_id": ids, "secrets": shared.get().scan(texts)},
        _FINDINGS_SCHEMA,
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Redact the secrets in ``text``, preserving all rows of ``docs``. Null text stays null."""
    shared = PerWorker(docs.sparkSession, lambda: scanner)
    redacted = map_text(
        docs, lambda texts: shared.get().redact(texts, placeholder), "string"
    )
    return docs.withColumn("text", redacted)


def _match_known_patterns(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    for kind, rule in _SECRET_PATTERNS.items():
        for index in _matching_text_indices(texts, rule.pattern).tolist():
            for match in re.finditer(rule.pattern, texts[index].as_py(), re.ASCII):
                if len(match[1]) >= rule.min_length:
                    yield index, kind, match


def _matching_text_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return the indices of matching texts, using Arrow's regex engine as a cheap prefilter."""
    matches = pc.match_substring_regex(texts, pattern).fill_null(False)
    return np.flatnonzero(matches.to_numpy(zero_copy_only=False))


def _redact_text(text: str, secrets: list[Secret], placeholder: str) -> str:
    segments, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            segments.append(text[cursor : secret.start])
        cursor = max(cursor, secret.end)
    return placeholder.join([*segments, text[cursor:]])
