"""Secret detection and redaction. All rules are evaluated in a single pass over the bytes, with no shuffle.

A combined automaton scans the texts in reverse to find the start position of every match of any rule. Each rule's own
automaton then runs forwards from only those positions to find the start and end of the secret.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.automaton import SEPARATOR, compile_anchored, compile_start_finder
from rosterlake.llm.batches import map_text_batches, split_batches, unpack_binary_column
from rosterlake.llm.columns import long_id


class SecretRule(NamedTuple):
    """A detection rule: a ``secret`` pattern preceded by an optional ``context`` pattern, both over UTF-8 bytes.

    A rule's matches are leftmost-longest and non-overlapping. Matches whose secret is shorter than ``min_length``
    bytes are filtered out afterwards, since enforcing the length in the pattern would multiply the automaton's states.
    The reported span covers only the secret, or also its context if ``whole_match`` is set.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""
    whole_match: bool = False


class Span(NamedTuple):
    """The location of a secret as code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# General-purpose credential patterns.
GENERIC_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        8,
        """(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Documented formats of specific tokens and keys.
FORMAT_RULES = (
    SecretRule("github", "(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("gitlab", "glpat-[A-Za-z0-9_-]+", 26),
    SecretRule("slack", "xox[abprs]-[0-9][A-Za-z0-9_-]+", 24),
    SecretRule("google", "AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe", "[sr]k_live_[A-Za-z0-9_]+", 24),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 36),
    SecretRule("bearer", "[A-Za-z0-9+/_.=-]+", 20, "[Aa]uthorization: Bearer "),
    SecretRule("url_login", r"[^\s:/@]+:[^\s:/@]+@", 6, "://"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class SecretScanner:
    """Scans texts with compiled rules. Raises ``re.error`` if a pattern can't be compiled to an automaton."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._combined = compile_start_finder(
            [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        )
        self._parts = [
            (compile_anchored(rule.context), compile_anchored(rule.secret))
            for rule in rules
        ]

    def scan(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Map the row index of each text with matches to its spans, sorted by start offset and then rule order."""
        data, offsets = unpack_binary_column(texts.fill_null(""))
        data = np.insert(data, offsets[1:], SEPARATOR)
        text_starts = offsets[:-1] + np.arange(len(texts))
        matches = sorted(self._secrets(data.tobytes()))
        if not matches:
            return {}
        starts, rule_ids, ends = np.array(matches).T
        rows = np.searchsorted(text_starts, starts, side="right") - 1
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        row_starts, starts, ends = (
            pos - np.searchsorted(continuations, pos)
            for pos in (text_starts[rows], starts, ends)
        )
        spans = defaultdict(list)
        for row, rule_id, start, end in np.column_stack(
            [rows, rule_ids, starts - row_starts, ends - row_starts]
        ).tolist():
            spans[row].append(Span(self._rules[rule_id].kind, start, end))
        return dict(spans)

    def _secrets(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield the start byte offset, rule index and end byte offset of every span."""
        states = self._combined.states_after(data[::-1])[::-1]
        match_starts = np.flatnonzero(self._combined.accepts.any(axis=1).take(states))
        for rule_id, (context, secret) in enumerate(self._parts):
            rule, end = self._rules[rule_id], 0
            for match_start in match_starts[
                self._combined.accepts[states[match_starts], rule_id]
            ].tolist():
                if match_start < end:
                    continue
                for secret_start in reversed(
                    list(context.match_ends(data, match_start))
                ):
                    if (
                        end := max(secret.match_ends(data, secret_start), default=-1)
                    ) >= 0:
                        break
                if end - secret_start >= rule.min_length:
                    yield (
                        match_start if rule.whole_match else secret_start
                    ), rule_id, end


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Scan each row's full text and return ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end``.

    Spans from different rules may overlap; those with the same start follow rule order. Null or empty texts have no
    spans. Null and duplicate ids pass through unchanged, empty input returns no rows, and other columns are ignored.
    """
    scanner = SecretScanner(rules)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        secrets_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        )
        for batch in split_batches(batches, "text"):
            spans = scanner.scan(batch["text"])
            secrets = pa.array(
                [spans.get(row, []) for row in range(len(batch))], secrets_type
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": secrets})

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    return map_text_batches(docs.select(long_id(), "text"), scan_batches, schema)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each :func:`scan_secrets` span in ``text`` with ``placeholder`` and add the span count as ``n_secrets``.

    Overlapping spans share one placeholder. Texts without secrets, null texts and all other columns are unchanged.
    """
    scanner = SecretScanner(rules)

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            texts, counts = batch["text"], np.zeros(len(batch), np.int64)
            spans = scanner.scan(texts)
            counts[list(spans)] = [len(row_spans) for row_spans in spans.values()]
            redacted = pa.array(
                [
                    _redact_spans(texts[row].as_py(), spans[row], placeholder)
                    for row in spans
                ],
                texts.type,
            )
            updated_columns = {
                "text": pc.replace_with_mask(texts, counts > 0, redacted),
                "n_secrets": counts,
            }
            yield pa.record_batch(
                {
                    name: updated_columns.get(name, batch[name])
                    for name in batch.column_names
                }
            )

    input_df = docs.withColumn("n_secrets", F.lit(0).cast("long"))
    return map_text_batches(input_df, redact_batches, input_df.schema)


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    unredacted_parts, position = [], 0
    for span in spans:
        if span.start >= position:
            unredacted_parts.append(text[position : span.start])
        position = max(position, span.end)
    return placeholder.join([*unredacted_parts, text[position:]])
