"""Small synthetic corpora with the edge cases that every operator must handle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from rarelens.frames import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko ku ma mi mo na ni no ta ti to ra ri".split(),
    "bb": "sch ber ung lich heit ein pf tz ür ach ent wer".split(),
    "cc": "жа ми ло ст ов ен пр ка ть ый".split(),
}

# Column names that the operators use internally or in their output.
COLLIDING_COLUMNS = (
    "row key _key _copy _result _row _own_digest _fact_digest _own_doc_id _fact_doc_id digest node"
    " root bucket content size spans ranges values route text_key n_tokens n_words n_removed score"
    " kept weight tokens margin_0 probability selected anchors token_ids class_id with.dot"
    " a_ids groups row_id pair term n p group value rank"
).split()


def words(rng, n_words, language="aa"):
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng, n_words, language="aa"):
    return " ".join(words(rng, n_words, language))


def apply_random_edits(rng, text, n_edits):
    """Return ``text`` with random word insertions, deletions and substitutions."""
    tokens = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1), "bb")
    return " ".join(tokens)


def make_edge_case_rows():
    """Generate exact and near duplicates, shared passages, nulls, blanks, ties and long texts."""
    rng = random.Random(5)
    passage = random_text(rng, 40)
    long_text = random_text(rng, 30_000)
    texts = [
        random_text(rng, rng.randint(1, 120), rng.choice(list(SYLLABLES)))
        for _ in range(40)
    ]
    texts += [
        f"{random_text(rng, rng.randint(20, 60))} {passage} {random_text(rng, 30)}"
        for _ in range(12)
    ]
    texts += [apply_random_edits(rng, text, 2) for text in texts[40:46]] + [
        texts[3]
    ] * 9
    texts += [
        texts[41].replace(" ", "\t \n"),
        texts[41] + " ",
        " " + texts[41],
        texts[41].upper(),
    ]
    texts += [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12 + 34",
        "a",
        "a\u00a0b",
        "ab",
        "\0 \0",
    ]
    texts += [
        "é" * 200,
        "x" + "é" * 150,
        "a " * 300,
        "a " * 200,
        "漢字かな🙂" * 30,
        "🙂漢字かな" * 20,
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 40),
        "z" * 5000,
        "<|endoftext|>It's<|endoftext|>",
    ]
    ids = rng.sample(range(-50, 400), len(texts))
    rows = [
        (
            doc_id,
            text,
            rng.choice(["aa", "bb", None]),
            rng.choice(["web", "web", "books", None]),
        )
        for doc_id, text in zip(ids, texts)
    ]
    duplicate_id_rows = [
        (ids[0], passage, "aa", "web"),
        (ids[0], texts[44], "aa", "web"),
    ]
    null_id_rows = [
        (None, texts[3], None, None),
        (None, random_text(rng, 50), "aa", None),
        (None,) * 4,
    ]
    return [
        *rows,
        rows[5],
        rows[5],
        rows[42],
        *duplicate_id_rows,
        *null_id_rows,
        (2**62, passage, "aa", "web"),
    ]


def make_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame from null-padded rows, adding all ``COLLIDING_COLUMNS``."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    extra_columns = (f"'extra' AS `{name}`" for name in COLLIDING_COLUMNS)
    return (
        create_local_dataframe(spark, padded_rows, SCHEMA)
        .selectExpr("*", *extra_columns)
        .repartition(partitions)
    )


def write_documents(rows, folder):
    schema = pa.schema(
        {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / "documents.parquet")
    return str(folder)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
