"""Detect credentials in text using three plaintext patterns and structural validation of encoded keys and tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.key_formats import from_base64, detect_key_format, detect_token_type
from tillhouse.llm.words import to_valid_utf8, null_to_empty

# Maps each kind of plaintext secret to its regex and the minimum length of the regex's capture group.
PLAINTEXT_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Line breaks may be literal or backslash-escaped, as in JSON and source code.
WHITESPACE_PATTERN = r"(?:\s|\\[rn])"
PEM_PATTERN = (
    rf"-----BEGIN ([A-Z0-9 ]+)-----(?:{WHITESPACE_PATTERN}*+[\w-]++: [^\r\n\\]{{0,200}}+)*+"
    rf"((?:[A-Za-z0-9+/]++|{WHITESPACE_PATTERN})++)(?:[A-Za-z0-9+/=]++|{WHITESPACE_PATTERN})*+-----END \1-----"
)
JWT_PATTERN = r"(?<![\w-])e[wy][\w-]{10,}+(?:\.[\w-]*+){2}(?:(?:\.[\w-]++){2})?"
NEWLINE_PATTERN = rf"(?:[\r\n]|\\[rn]){WHITESPACE_PATTERN}*+"
BASE64_PATTERN = rf"[\w+/-]{{40,}}+(?:{NEWLINE_PATTERN}[\w+/-]{{40,}}+)*+({NEWLINE_PATTERN}[\w+/-]++)?={{0,2}}"
HEX_PATTERN = r"[0-9A-Fa-f]{64,}+|[0-9A-Fa-f]{2}(?::\s*+[0-9A-Fa-f]{2}){31,}+"

# Texts that don't match this pattern have no detectable secrets, so they are never sent to the Python UDF.
PREFILTER_PATTERN = rf"[\w+/-]{{20}}|-----BEGIN|(?::\s*+[0-9A-Fa-f]{{2}}){{8}}|{PLAINTEXT_PATTERNS['assign'][0]}"

# Maximum number of nested encodings to decode, e.g. for a whole key file embedded in a manifest as base64.
MAX_DECODE_DEPTH = 3

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def scan_secrets(
    docs: DataFrame, text_col: str = "text", output_col: str = "secrets"
) -> DataFrame:
    """Add each text's secrets as an array of (`kind`, `start`, `end`) spans, in code points with an exclusive end.

    Plaintext secrets are the leftmost, non-overlapping matches of `PLAINTEXT_PATTERNS`. In addition, every base64 or
    hex string (PEM-armoured or not) and every JWT-like string is decoded and parsed. It is reported, with its format
    as the kind, only if it is a private key or a signed or encrypted token. Spans are sorted by start, with plaintext
    kinds first on ties. Spans of different kinds may overlap.

    Rows are processed independently, with no shuffle. A null or empty text yields an empty array. Other columns pass
    through, except that an existing `output_col` is overwritten.
    """

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py()) if text.is_valid else [] for text in texts],
            SPANS_TYPE,
        )

    return docs.withColumn(
        output_col,
        find_secrets_udf(
            when(col(text_col).rlike(PREFILTER_PATTERN), to_valid_utf8(text_col))
        ),
    )


def redact_secrets(
    text: Column | str, secrets: Column | str, placeholder: str = "[SECRET]"
) -> Column:
    """Replace each secret span with `placeholder`, merging overlapping spans. A null text yields an empty string."""
    text = null_to_empty(text)

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substr(text, acc["upto"] + 1, span["start"] - acc["upto"])
        segment = when(
            span["start"] >= acc["upto"], concat(preceding_text, lit(placeholder))
        ).otherwise("")
        end_offset = greatest(acc["upto"], span["end"])
        return struct(
            concat(acc["text"], segment).alias("text"), end_offset.alias("upto")
        )

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("upto"))
    return aggregate(
        secrets,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["upto"] + 1)),
    )


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    plaintext_spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in PLAINTEXT_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    encoded_spans, max_end = [], 0
    for span in sorted(
        _find_encoded_secrets(text, MAX_DECODE_DEPTH),
        key=lambda span: (span[1], -span[2]),
    ):
        if span[2] > max_end:
            encoded_spans.append(span)
            max_end = span[2]
    return sorted(plaintext_spans + encoded_spans, key=lambda span: span[1])


def _find_encoded_secrets(text: str, max_depth: int) -> Iterator[tuple[str, int, int]]:
    for match in re.finditer(JWT_PATTERN, text, re.ASCII):
        for token in dict.fromkeys([match[0], ".".join(match[0].split(".")[:3])]):
            if kind := detect_token_type(token):
                yield kind, match.start(), match.start() + len(token)
    for decode, encoded, start, end in _find_encoded_candidates(text):
        try:
            content = decode(re.sub(f"{WHITESPACE_PATTERN}|:", "", encoded))
        except ValueError:
            continue
        nested_spans = (
            _find_encoded_secrets(content.decode("latin-1"), max_depth - 1)
            if max_depth > 1
            else iter(())
        )
        if kind := detect_key_format(content) or next(nested_spans, [None])[0]:
            yield kind, start, end


def _find_encoded_candidates(text: str) -> Iterator[tuple]:
    """Yield (decoder, encoded text, start, end) for each substring that may be encoded bytes."""
    for match in re.finditer(PEM_PATTERN, text, re.ASCII):
        yield from_base64, match[2], *match.span()
    for match in re.finditer(HEX_PATTERN, text, re.ASCII):
        yield bytes.fromhex, match[0], *match.span()
    for match in re.finditer(BASE64_PATTERN, text, re.ASCII):
        # Consecutive long lines may be one wrapped value, with or without a short final line, or one value per line.
        spans = {
            match.span(),
            (match.start(), match.start(1) if match[1] else match.end()),
        }
        spans.update(
            line_match.span()
            for line_match in re.compile(r"[^\s\\]{40,}").finditer(text, *match.span())
        )
        for start, end in spans:
            yield from_base64, text[start:end], start, end
