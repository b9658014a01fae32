"""Secret detection and redaction using regex patterns and a conditional random field (CRF).

The regexes catch the obvious cases, and their matches are always kept. The CRF tagger detects
additional secrets from each token's shape, its surrounding words and the file type.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from tillflow.llm import arrays, cluster, crf, frames, secret_examples, words
from tillflow.llm.crf import Crf
from tillflow.llm.secret_features import TABLE_SIZE, Tokens

Span = tuple[str, int, int]

# Secret kind -> (regex whose last capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
TAGGED = "tagged"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_EXCERPT_RADIUS = 10
_MAX_EXCERPT_LENGTH = 1_000
_EXCERPT_FRACTION = 0.7


def fit_tagger(
    docs: DataFrame, max_documents: int = 1_000, made_up: int = 4_000
) -> Crf:
    """Train a CRF tagger on ``docs`` using weak supervision instead of manual labels.

    Samples up to ``max_documents`` documents by hash and labels a few short excerpts of each with
    the regex patterns. The excerpts are augmented with ``made_up`` synthetic credentials and the
    same number of hard negatives. If the corpus is empty, only synthetic examples are used.
    """
    cluster.prepare_session(docs.sparkSession)
    texts = docs.select(
        xxhash64("doc_id", "text").alias("draw"), frames.text().alias("text")
    )
    fraction = max_documents / max(docs.count(), 1)
    sample_df = texts.filter(pmod("draw", lit(2**40)) < fraction * 2**40)
    excerpts_col = frames.batch_udf(
        _extract_excerpts, "file_kind long, texts array<string>"
    )("text")
    excerpts_df = (
        sample_df.select("draw", excerpts_col.alias("found")).distinct().orderBy("draw")
    )
    rows = excerpts_df.limit(max_documents).collect()
    excerpts = [(text, row.found.file_kind) for row in rows for text in row.found.texts]
    return _train_crf(excerpts, made_up)


def find_secrets(
    docs: DataFrame, tagger: Crf, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each detected secret.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by kind, with
    ``PATTERNS`` kinds first. Spans of different kinds may overlap, but a ``TAGGED`` span is dropped
    if regex matches fully cover it. Null or empty text yields no spans. Rows are processed
    independently, without a shuffle. An assignment's span covers only the value, unless
    ``whole_matches`` is set, in which case it starts at the keyword.
    """
    cluster.prepare_session(docs.sparkSession)
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            detect_secret_spans(texts, tagger_bc.value, whole_matches),
            pa.list_(_SPAN_TYPE),
        )

    return docs.withColumn(
        "secrets", frames.batch_udf(detect_batch, _SPANS_SCHEMA)(frames.text())
    )


def redact_secrets(
    docs: DataFrame, tagger: Crf, placeholder: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret in the ``text`` column with ``placeholder``, preserving nulls."""
    cluster.prepare_session(docs.sparkSession)
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact_batch(texts: pa.Array) -> pa.Array:
        detections = zip(
            texts, detect_secret_spans(texts, tagger_bc.value), strict=True
        )
        redacted = [
            _redact_text(text.as_py(), spans, placeholder) if spans else None
            for text, spans in detections
        ]
        return pa.array(redacted, pa.string())

    redacted_col = frames.batch_udf(redact_batch, "string")(frames.text())
    return docs.withColumn("text", coalesce(redacted_col, "text"))


def detect_secret_spans(
    texts: pa.Array, tagger: Crf, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the secret spans for each text in a batch, as described in ``find_secrets``."""
    spans_by_row = _find_pattern_spans(texts, whole_matches)
    tokens = Tokens.of(texts)
    emissions = tagger.emissions(tokens.features(tokens.file_kinds()))
    tags = tagger.decode(emissions, tokens.words.offsets)
    rows, first_tokens, last_tokens = crf.spans(tags, tokens.words.offsets)
    byte_bounds = tokens.words.starts[first_tokens], tokens.words.ends[last_tokens]
    starts, ends = words.to_code_point_offsets(
        tokens.data, tokens.byte_offsets[rows], *byte_bounds
    )
    for lo, hi in pairwise(arrays.run_offsets(rows)):
        spans = spans_by_row[rows[lo]]
        is_covered = _coverage_mask(spans, ends[hi - 1])
        tagged = zip(starts[lo:hi].tolist(), ends[lo:hi].tolist(), strict=True)
        spans += [
            (TAGGED, start, end)
            for start, end in tagged
            if not is_covered[start:end].all()
        ]
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _find_pattern_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        # Arrow's regex matcher is much faster but returns no offsets, so use it as a prefilter.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans_by_row[row] += [
                (kind, *match.span(0 if whole_matches else match.lastindex))
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII)
                if len(match[match.lastindex]) >= min_length
            ]
    return spans_by_row


def _coverage_mask(spans: list[Span], length: int) -> np.ndarray:
    is_covered = np.zeros(length, bool)
    for _, start, end in spans:
        is_covered[start:end] = True
    return is_covered


def _redact_text(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _extract_excerpts(texts: pa.Array) -> pa.Array:
    """Extract excerpts around each text's first digit-containing, longest and middle tokens."""
    tokens = Tokens.of(texts)
    starts = tokens.words.starts
    ends = tokens.words.ends
    has_digit = tokens.has_digit()

    def iter_excerpts(lo: int, hi: int) -> Iterator[bytes]:
        lengths = ends[lo:hi] - starts[lo:hi]
        for centre in sorted(
            {has_digit[lo:hi].argmax(), lengths.argmax(), len(lengths) // 2}
        ):
            start = starts[lo + max(centre - _EXCERPT_RADIUS, 0)]
            end = ends[min(lo + centre + _EXCERPT_RADIUS, hi - 1)]
            if end - start <= _MAX_EXCERPT_LENGTH:
                yield tokens.data[start:end].tobytes()

    bounds = pairwise(tokens.words.offsets)
    excerpts = [list(iter_excerpts(lo, hi)) if hi > lo else [] for lo, hi in bounds]
    return arrays.to_struct_array(
        file_kind=tokens.file_kinds(), texts=pa.array(excerpts, pa.list_(pa.string()))
    )


def _generate_examples(
    excerpts: list[tuple[str, int]], made_up: int
) -> Iterator[tuple[str, int, list[Span]]]:
    """Yield (text, file kind, synthetic spans). A kind of -1 means infer it from the text."""
    rng = random.Random(0)
    yield from ((text, file_kind, []) for text, file_kind in excerpts)
    for _ in range(made_up):
        for prefix, secret, suffix in (
            secret_examples.generate_credential(rng),
            (secret_examples.generate_hard_negative(rng), "", ""),
        ):
            if excerpts and rng.random() < _EXCERPT_FRACTION:
                text, file_kind = rng.choice(excerpts)
            else:
                text, file_kind = secret_examples.generate_filler(rng), -1
            text += " "
            boundaries = [match.end() for match in re.finditer(r"[\w.,]\s\b", text)]
            insert_at = rng.choice([0, len(text), *rng.choices(boundaries or [0], k=4)])
            head = text[:insert_at] + prefix
            span = (TAGGED, len(head), len(head) + len(secret))
            yield f"{head}{secret}{suffix} {text[insert_at:]}", file_kind, [span]


def _train_crf(excerpts: list[tuple[str, int]], made_up: int) -> Crf:
    texts, file_kinds, synthetic_spans = zip(
        *_generate_examples(excerpts, made_up), strict=True
    )
    tokens = Tokens.of(pa.array(texts))
    spans = map(list.__add__, synthetic_spans, _find_pattern_spans(pa.array(texts)))
    is_secret = np.concatenate(list(map(_coverage_mask, spans, map(len, texts))))
    (starts,) = words.to_code_point_offsets(
        tokens.data, np.zeros(1, int), tokens.words.starts
    )
    is_secret = is_secret[starts]
    is_run_start = arrays.run_starts(
        is_secret, arrays.offsets_to_segment_ids(tokens.words.offsets)
    )
    tags = np.where(is_run_start, crf.BEGIN, crf.INSIDE) * is_secret
    file_kinds = np.where(np.array(file_kinds) < 0, tokens.file_kinds(), file_kinds)
    features = np.column_stack(list(tokens.features(file_kinds)))
    return crf.fit(features, tags, tokens.words.offsets, TABLE_SIZE)
