"""A small synthetic corpus with injected test cases and edge-case rows.

All data is synthetic, including the insults, the email addresses and the deliberately garbled texts.
"""

from __future__ import annotations

import random
import zlib
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN

INSULTS = ["nincompoop", "blockhead", "scallywag"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\N{BYTE ORDER MARK}İ ΟΔΟΣ 🙂 漢字\x00\x1c\x85 end",
]

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vé", "dor", "pi", "na", "esh", "ü"]
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
_LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
_EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


class Document(NamedTuple):
    """A row of ``documents`` with its labels."""

    doc_id: int
    text: str | None
    source: str | None
    quality: int | None
    toxic: int | None


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random pseudo-words, some common and some rare."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_words(
            rng, rng.choice([0, 1, 1])
        )
    return words


def assign_fold(doc_id: int, n_folds: int) -> int:
    """Assign a document to a fold by hashing its id."""
    return zlib.crc32(str(doc_id).encode()) % n_folds


def generate_documents() -> list[Document]:
    """Generate documents of which about 20% are junk, 20% are toxic and half come from one source.

    Unlabelled duplicates, near duplicates and edge cases are appended at the end.
    """
    rng, rows = random.Random(11), []
    for doc_id in range(400):
        words, is_junk, is_toxic = (
            generate_words(rng, rng.randint(60, 220)),
            rng.random() < 0.2,
            rng.random() < 0.2,
        )
        for _ in range(4 * is_toxic):
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        if doc_id % 10 == 3:
            words.insert(20, f"user{doc_id}@mail.example")
        if doc_id % 25 == 4:
            words.append(
                rng.choice(
                    [
                        "\nAll rights reserved.",
                        "\nReleased under the MIT\nLicense.",
                        "(CC-BY)",
                    ]
                )
            )
        text = " ".join(f"{word}##" if is_junk else word for word in words)
        source = rng.choices(["web", "books", "Zines", "é", None], [10, 4, 3, 2, 1])[0]
        rows.append(Document(doc_id, text, source, int(not is_junk), int(is_toxic)))
    clean = [row.text for row in rows if row.quality and len(row.text) > 800]
    extras = [
        *clean[:3],
        *(" ".join(apply_random_edits(rng, text.split(" "), 1)) for text in clean[3:8]),
        *EDGE_CASE_TEXTS,
    ]
    extras.append(" ".join(generate_words(rng, 3000)))
    return rows + [
        Document(1000 + i, text, "web", None, None) for i, text in enumerate(extras)
    ]


def generate_vectors(n_rows: int = 600, dim: int = 12) -> list[tuple]:
    """Generate vectors with varying norms, about 20% of them identical, plus invalid vectors and a zero vector."""
    rng = np.random.default_rng(3)
    matrix = (
        rng.normal(size=(n_rows, dim)) * rng.uniform(0.2, 1.5, (n_rows, 1))
    ).astype(np.float32)
    matrix[rng.random(n_rows) < 0.2] = matrix[0]
    ones = [1.0] * (dim - 1)
    edge_cases = [None, [NAN, *ones], [None, *ones], [-INF, *ones], [0.0] * dim]
    return [
        *enumerate(matrix.tolist()),
        *((-100 * (i + 1), vector) for i, vector in enumerate(edge_cases)),
    ]


def write_corpus(
    output_dir: Path, documents: list[Document], vectors: list[tuple]
) -> str:
    """Write the documents, labels and embeddings tables as Parquet and return their directory."""
    rows = [
        row._asdict() | {"lang": "xx", "n_chars": len(row.text or "")}
        for row in documents
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, _DOCUMENTS_SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(rows, _LABELS_SCHEMA), output_dir / "labels.parquet"
    )
    embeddings = [dict(zip(_EMBEDDINGS_SCHEMA.names, row)) for row in vectors]
    pq.write_table(
        pa.Table.from_pylist(embeddings, _EMBEDDINGS_SCHEMA),
        output_dir / "embeddings.parquet",
    )
    return str(output_dir)
