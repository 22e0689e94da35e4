"""Folders of awkward and of empty corpus tables. Their personal data and credentials are made up."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from reelstock.llm.corpus import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, apply_random_edits, generate_text
from tests.support import make_arrow_table

SENSITIVE_TEXTS = [
    "é🎞 jo@mail.example, a@b.c_d@e.f x@y and @z.example",
    "10.0.0.1.2.3.4 256.1.1.1 0001.2.3.00255 1.2.3",
    "4111 1111-1111 1111 and 4111111111111112, 4111111111111111 1, 000000000000",
    "+1 (555) 010-0199. +12345678 +49.30.1234.5678 +0000 0000 0000",
    "API_KEY: 'abcdefghijkl' token=short ſecret=abcdefghijkl passwd\"  =  0123456789abcdef",
    "AKIA0000000000000 AKIA00000000000000x deadbeefdeadbeef deadbeefdeadbee",
]
URLS = [
    None,
    "",
    "no scheme/de/",
    "https://ORG",
    "https://org/",
    "https://notorg/x",
    "HTTP://WWW.Example.ORG/es/1?x=/y#z",
    "http://example.org/ES/",
    "http://example.org/en/19",
    "http://myexample.org/es/",
    "http://É.com/de/\n",
    "http://a.com?x=://b.com/fr/",
    "http://a.com:80/fr/",
    "://" + "/deep" * 500,
    *["https://casino.example.net/en/1"] * 8,
]


def write_corpus(folder: Path, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    random = Random(0)
    base_texts = [generate_text(random, random.randint(40, 150)) for _ in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *SENSITIVE_TEXTS,
        *base_texts,
        *base_texts[:3],
        "x y z " * 40,
        "#a | <b>\n \n \nc\nc",
    ]
    texts += [
        apply_random_edits(random, base_texts[0], num_edits)
        for num_edits in (1, 1, 2, 3, 9)
    ]
    sources = [None, "", "B", "a", "é"]
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"),
        documents=[
            (25 * n - 100, text, None, sources[n % 5], None)
            for n, text in enumerate(texts)
        ],
        labels=[(25 * n, (1, 1, None, 0)[n % 4], None) for n in range(80)],
        benchmark=list(
            enumerate([*EDGE_CASE_TEXTS, *SENSITIVE_TEXTS, *base_texts[:3]])
        ),
        pages=[(n, url, None) for n, url in enumerate(URLS)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
