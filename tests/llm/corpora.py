"""Small test corpora. All text, including the malformed samples, is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' own columns, plus some that are awkward to reference.
CONFLICTING_COLUMNS = """
    doc_order text_hash host_hash line_no lost removed n_words kept count key first root fingerprint
    repeat_no segments start window removed_spans size rate copies source_key copy_no word mentions
    score held_out row_no N_TOKENS findings earlier n_hit contaminated _extra_3 odd.name
""".split()

_SYLLABLES = "ka Lo mi tre an ou É ßen 서울 ri qu 7 don't x-ray 😀".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    words = (rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_edge_case_items():
    return [
        (2, generate_text("question", 30)),
        (10, generate_text("question", 30).upper() + " " + generate_text("answer", 5)),
        (3, "Short, odd item!"),
        (3, "lone"),
        (None, generate_text("nameless", 13)),
        (4, None),
        (5, " ?! "),
    ]


def make_edge_case_documents():
    passage = generate_text("passage", 60)
    article = generate_text("article", 400)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c ",
            "Lone",
            "two words",
            "a\u00a0b \u2003 c\x00d\x1f \x85",
        ),
        *(
            article,
            article,
            article.replace(" ", " \n\t", 50),
            article + " tail",
            article.upper(),
        ),
        *(
            f"{generate_text(n, 25 + n)}\n{passage}\n{generate_text(-n, 5 * n)}"
            for n in range(1, 9)
        ),
        *(" ".join(passage.split()[:length]) for length in (19, 20, 21)),
        *("ha " * 400, "z" * 99, "z" * 100, "z" * 300, "one two three " * 40),
        *("é" * 120, "ê" + "é" * 60),
        *(
            f"{generate_text('loop', 22)} | " * 3,
            "same line\n\nsame line\n \nsame line \n#*$%&|<>" * 2,
        ),
        f"{generate_text('before', 40)} {make_edge_case_items()[0][1].replace(' ', ', ')} short odd ITEM",
        f"{generate_text('much', 900)} {make_edge_case_items()[4][1]}",
        "MIT License; the Apache-License. General\npublic LICENSE mit licensed mİt license",
        "it's <|endoftext|> we'll  <|endoftext|>\n\n\n x'S 12ab!?'d  \u3000 \u2028 end  ",
        f"{generate_text('long', 30_000)} {article} {generate_text('long', 300)}",
        "w" * 70_000,
    ]
    sources = ["b", "b", "a", None, "b", "É", "Z"]
    docs = [
        (3 * n - 9, text, sources[n % len(sources)]) for n, text in enumerate(texts)
    ]
    duplicate_text = generate_text("twice", 50)
    shared_prefix = generate_text("shared id", 40)
    return [
        *docs,
        *[(500, duplicate_text, "a")] * 2,
        *((501, f"{shared_prefix} {suffix}", "a") for suffix in ("left", "right")),
        *(
            (None, text, "b")
            for text in (
                duplicate_text,
                generate_text("no id", 30),
                generate_text("no id", 35),
            )
        ),
        (None, None, None),
        (2**62, "", "nothing but empty texts"),
    ]


def write_corpus(corpus_dir, docs, items, extra_columns=()) -> str:
    """Write the documents (split across three files) and benchmark tables; return the directory."""
    column_names = ["doc_id", "text", "source", "n_chars", *extra_columns]
    column_types = [
        pa.int64(),
        pa.string(),
        pa.string(),
        pa.int64(),
        *[pa.string()] * len(extra_columns),
    ]
    records = [
        dict(zip(column_names, (*doc, len(doc[1] or ""), *extra_columns)))
        for doc in docs
    ]
    Path(corpus_dir, "documents.parquet").mkdir()
    for part in range(3):
        table = pa.Table.from_pylist(
            records[part::3], pa.schema(zip(column_names, column_types))
        )
        pq.write_table(
            table, Path(corpus_dir, "documents.parquet", f"part-{part}.parquet")
        )
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    benchmark = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    pq.write_table(benchmark, Path(corpus_dir, "benchmark.parquet"))
    return str(corpus_dir)


def read_corpus(corpus_dir):
    """Read the documents and benchmark items in ``corpus_dir`` as lists of tuples."""

    def read_rows(table_name, *columns):
        table = pq.read_table(
            Path(corpus_dir, f"{table_name}.parquet"), columns=list(columns)
        )
        return list(zip(*table.to_pydict().values()))

    return read_rows("documents", "doc_id", "text", "source"), read_rows(
        "benchmark", "item_id", "text"
    )
