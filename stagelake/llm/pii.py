"""PII detection and redaction using regex patterns and a skip-chain conditional random field (CRF).

Pattern matches are always kept. The CRF adds names, secrets and numbers that it detects from context,
and propagates a label from one mention to repeated or similar mentions anywhere in the same text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, length
from pyspark.sql.pandas.types import from_arrow_type

from stagelake.llm.grouping import bounded_sample
from stagelake.llm.pii_annotation import annotate
from stagelake.llm.pii_patterns import Span, sort_spans, pattern_spans
from stagelake.llm.skip_chain import SkipChainCRF
from stagelake.llm.texts import make_text_udf, sanitize_text
from stagelake.llm.token_graph import LABELS, build_graph, span_labels

SAMPLE_ROWS = 800
SAMPLE_CHARACTERS = 3000

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def _collect_sample(df: DataFrame, sample_rows: int, sample_characters: int) -> list:
    """Collect a bounded sample of texts within the length limit, sorted so order is independent of partitioning."""
    sample_df = bounded_sample(df, sample_rows, col("text"))
    return sorted(sample_df.where(length("text") <= sample_characters).collect())


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF tagger. It tags a token when the probability of one PII kind is at least ``confidence``."""

    field: SkipChainCRF
    confidence: float = 0.8

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> PiiTagger:
        """Fit the tagger on fully annotated texts."""
        texts = [text for text, _ in examples]
        graph, nodes = build_graph(texts, [pattern_spans(text) for text in texts])
        labels = span_labels(nodes, [spans for _, spans in examples], default=0)
        return cls(
            SkipChainCRF.fit(
                graph, np.where(graph.fixed < 0, labels, graph.fixed), len(LABELS)
            )
        )

    def tag(self, texts: Sequence[str]) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the regex spans and CRF spans of each text. Same-kind CRF spans one space apart are merged."""
        regex_spans = [pattern_spans(text) for text in texts]
        graph, nodes = build_graph(texts, regex_spans)
        marginals = self.field.marginals(graph)[1:]
        crf_spans: list[list[Span]] = [[] for _ in texts]
        for node in np.flatnonzero(
            (graph.fixed < 0) & (marginals.max(axis=0) >= self.confidence)
        ):
            text_index, start, end = (int(values[node]) for values in nodes)
            kind = LABELS[1 + marginals[:, node].argmax()]
            spans = crf_spans[text_index]
            if (
                spans
                and spans[-1].kind == kind
                and texts[text_index][spans[-1].end : start] == " "
            ):
                start = spans.pop().start
            spans.append(Span(kind, start, end))
        return regex_spans, crf_spans

    def spans(self, text: Column | str = "text") -> Column:
        """Return a text's spans (``kind``, ``start``, ``end``, ``by_pattern``), sorted by start, then kind.

        Offsets are in code points, and the end is exclusive. Null or empty text has no spans.
        """

        def tag_block(block: pa.Array) -> pa.Array:
            rows = []
            for regex_spans, crf_spans in zip(*self.tag(block.to_pylist())):
                regex_span_set = set(regex_spans)
                rows.append(
                    [
                        (*span, span in regex_span_set)
                        for span in sort_spans([*regex_spans, *crf_spans])
                    ]
                )
            return pa.array(rows, pa.list_(_SPAN_TYPE))

        return make_text_udf(
            tag_block, f"array<{from_arrow_type(_SPAN_TYPE).simpleString()}>"
        )(text)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in ``text`` with its kind, e.g. ``[EMAIL]``. Overlapping spans merge into the first.

        ``n_chars`` is recomputed for redacted texts if the column exists. Everything else is unchanged,
        including null texts and duplicate rows.
        """

        def redact_block(block: pa.Array) -> pa.Array:
            texts = block.to_pylist()
            detected = (
                sort_spans([*regex_spans, *crf_spans])
                for regex_spans, crf_spans in zip(*self.tag(texts))
            )
            redacted = [
                _redact_spans(text, spans) if spans else None
                for text, spans in zip(texts, detected)
            ]
            return pa.array(redacted, pa.string())

        new_text = make_text_udf(redact_block, "string")("text")
        updates = {"text": new_text, "n_chars": length(new_text)}
        return docs.withColumns(
            {
                name: coalesce(new, name)
                for name, new in updates.items()
                if name in docs.columns
            }
        )


def train_tagger(
    annotated_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_characters: int = SAMPLE_CHARACTERS,
) -> PiiTagger:
    """Fit a tagger on at most ``sample_rows`` rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Null ``spans`` are treated as empty. Texts longer than ``sample_characters`` are excluded, never truncated.
    """
    examples_df = annotated_df.select(
        sanitize_text(), coalesce("spans", array()).alias("spans")
    )
    rows = _collect_sample(examples_df, sample_rows, sample_characters)
    return PiiTagger.fit(
        [
            (text, [Span(span.kind, span.start, span.end) for span in spans])
            for text, spans in rows
        ]
    )


def bootstrap_tagger(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_characters: int = SAMPLE_CHARACTERS,
) -> PiiTagger:
    """Fit a tagger without manual labels, on ``sample_rows`` synthetic examples from at most that many texts.

    Texts longer than ``sample_characters`` are excluded from the sample. Inference has no length limit.
    """
    texts = sorted(
        {
            "",
            *(
                text
                for (text,) in _collect_sample(
                    docs.select(sanitize_text()), sample_rows, sample_characters
                )
            ),
        }
    )
    return PiiTagger.fit(
        [annotate(text, seed) for seed, text in zip(range(sample_rows), cycle(texts))]
    )
