"""Normalize the case, whitespace and Unicode form of text."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: str) -> Column:
    """Normalize text to lowercase Unicode NFC, then collapse and trim spaces and tabs.

    Spark has no built-in Unicode normalization, so a Python UDF handles non-ASCII values.
    """

    @F.arrow_udf("string")
    def to_lowercase_nfc(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                item and unicodedata.normalize("NFC", item).lower()
                for item in texts.to_pylist()
            ],
            pa.string(),
        )

    non_ascii_text = F.expr(
        f"CASE WHEN octet_length({text}) > length({text}) THEN {text} END"
    )
    lowercased = F.coalesce(to_lowercase_nfc(non_ascii_text), F.lower(text))
    return F.trim(F.regexp_replace(lowercased, r"[ \t\xa0]+", " "))
