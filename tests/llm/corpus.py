"""Synthetic documents and helpers for building test DataFrames from them."""

import json
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetplace.llm.tables import DOCUMENTS_SCHEMA
from fleetplace.runtime import create_small_df

_LANGUAGES = {
    "en": ("the of and to in is", "th er in wh ing sh ou ble ly st"),
    "de": ("der die und den von zu", "sch ung keit ge ber ach ü pf tz ein"),
    "ru": ("и в не на что как", "ст ов ра ни ко про ть щи ю же"),
}


def generate_prose(num_words, lang="en", seed=0):
    """Generate synthetic sentences in which about 30% of the words are the language's stop words."""
    rng = random.Random(f"{lang}{seed}")
    stop_words, syllables = (part.split() for part in _LANGUAGES[lang])
    synthetic_words = ("".join(rng.choices(syllables, k=4)) for _ in range(num_words))
    words = [
        rng.choice(stop_words) if rng.random() < 0.3 else word
        for word in synthetic_words
    ]
    return " ".join(
        f"{' '.join(words[start : start + 12]).capitalize()}."
        for start in range(0, num_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 345 !?",
    "a b a b a b\na b a b a b\n\n \n \nA b #*$%&|<>",
    "\ufeffİstanbul\u00a0ſ K\u2003🚀 日本語 \x00\x1c\x85 e\u0301",
    generate_prose(30_000),
    "x" * 100_000,
    "1" * 50_000,
]
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, "en", "web")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=-2)
    ),
    (2**63 - 1, generate_prose(60, seed=1), None, None),
    (None, generate_prose(60, seed=2), "en", "web"),
    *[(50, generate_prose(60, seed=3), "en", "books")] * 2,
]


def documents(spark, rows):
    """Create a documents DataFrame from (id, text) rows, optionally followed by a language and a source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_small_df(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def add_conflicting_columns(df, *names):
    """Add dummy columns whose names may collide with an operator's output or intermediate columns."""
    return df.withColumns(
        dict.fromkeys(
            [*names, "count", "key", "col", "_", "_salt", "a.b"], F.lit("clash")
        )
    )


def read_sample_column(sample_dir, table, key_col, value_col):
    """Read one column of a sample table into a dict keyed by ``key_col``."""
    arrow_table = pq.read_table(f"{sample_dir}/{table}.parquet")
    return dict(
        zip(
            arrow_table[key_col].to_pylist(),
            arrow_table[value_col].to_pylist(),
            strict=True,
        )
    )


def private_key_cases():
    """Map texts that contain fake private keys, or only mention keys, to their expected redacted output."""
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    body = ["Made+Up/" * 8, "NotAKey0" * 8, "Zz=="]
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0F", ""]
    plain_key = "\n".join([begin, *body, end])
    encrypted_key = "\r\n".join([begin, *headers, *body, end])
    mention = f"A key starts with {begin} and then goes on, as you know."
    return {
        json.dumps(
            {"key": plain_key, "next": 1}
        ): '{"key": "[PRIVATE_KEY]", "next": 1}',
        json.dumps(
            {"key": plain_key[:120], "next": 1}
        ): '{"key": "[PRIVATE_KEY]", "next": 1}',
        f"Here:\n{encrypted_key}\nThanks": "Here:\n[PRIVATE_KEY]\nThanks",
        f"{encrypted_key.removesuffix(end)}and here it breaks off": "[PRIVATE_KEY]\r\nand here it breaks off",
        f"The log began with\n{plain_key[40:]}.": "The log began with\n[PRIVATE_KEY].",
        plain_key[:110].replace("\n", " "): "[PRIVATE_KEY]",
        f"{mention}\n{plain_key}\n{mention}": f"{mention}\n[PRIVATE_KEY]\n{mention}",
    }
