"""Small test corpora. All text is synthetic, including the deliberately corrupted text."""

import string
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from panelspark.sources.literals import create_small_df

ALPHABETS = {"en": "abcdefg", "de": "hijklmä", "fr": "nopqrsé", "es": "tuvwxyñ"}

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row doc node key lot slice place first label words word term weight bucket block unique length piece
              count rate copies score kept secrets shard slot n_words n_tokens fingerprint dotted.name""".split()


def words(
    rng: Random, count: int, alphabet: str = string.ascii_lowercase, longest: int = 8
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, longest))) for _ in range(count)
    ]


def generate_prose(
    rng: Random,
    num_lines: int,
    alphabet: str = string.ascii_lowercase,
    longest: int = 8,
) -> str:
    sentences = [
        " ".join(words(rng, rng.randint(12, 30), alphabet, longest))
        for _ in range(num_lines)
    ]
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_junk(rng: Random, num_lines: int) -> str:
    corrupt_word = rng.choice(
        [
            lambda word: f"{word}###",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} |",
        ]
    )
    return "\n".join(
        " ".join(map(corrupt_word, words(rng, rng.randint(12, 30))))
        for _ in range(num_lines)
    )


def mutate_text(rng: Random, text: str, num_edits: int) -> str:
    parts = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(parts)), num_edits), words(rng, num_edits)
    ):
        parts[index] = word
    return " ".join(parts)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case rows in the document sort order used by the operators."""
    rng = Random(1)
    typical_text, other_text, null_id_text = (generate_prose(rng, 6) for _ in range(3))
    return [
        (
            -(2**63),
            "Größe \x00 🙂 ﬁn de siècle\r\n\x0b\x0c<|endoftext|> <s>  \n\n it's " * 9,
        ),
        (1, typical_text),
        (1, typical_text),
        (2, None),
        (3, ""),
        (4, " \n\t "),
        (5, typical_text),
        (6, "one"),
        (7, "A" + other_text),
        (7, "B" + generate_prose(rng, 6)),
        (8, None),
        (9, generate_prose(rng, 1200)),
        (2**63 - 1, "x" * 50_000),
        (None, null_id_text),
        (None, null_id_text),
    ]


def create_docs_df(spark, rows, num_partitions: int = 3):
    return create_small_df(spark, list(rows), "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(docs):
    """Add map-typed columns whose names may collide with those used by the operators."""
    return docs.withColumns(
        {
            name: F.create_map(F.lit("mine"), F.lit(name))
            for name in CONFLICTING_COLUMN_NAMES
        }
    )


def generate_labelled_corpus(size: int, seed: int = 0) -> tuple[list[dict], list[dict]]:
    """Generate documents in four synthetic languages, along with their labels. Every fifth document is junk."""
    rng, docs = Random(seed), []
    for doc_id in range(size):
        lang = rng.choices(list(ALPHABETS), [6, 2, 1, 1])[0]
        text = (
            generate_prose(rng, rng.randint(5, 9), ALPHABETS[lang], 3)
            if doc_id % 5
            else generate_junk(rng, 6)
        )
        docs.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": lang,
                "source": "web",
                "n_chars": len(text),
            }
        )
    return docs, [
        {"doc_id": doc_id, "quality": int(doc_id % 5 > 0), "toxic": 0}
        for doc_id in range(size)
    ]


def write_corpus(corpus_dir: Path, docs: list[dict], labels: list[dict]) -> str:
    string_type, long_type = pa.string(), pa.int64()
    schemas = {
        "documents": pa.schema(
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            }
        ),
        "labels": pa.schema(
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()}
        ),
    }
    corpus_dir.mkdir(exist_ok=True)
    for (name, schema), rows in zip(schemas.items(), (docs, labels)):
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_texts(corpus_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
